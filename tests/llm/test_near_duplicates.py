import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from accrue.llm.components import connected_components
from accrue.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from accrue.llm.scratch import Scratch
from accrue.llm.signatures import MinHashIndex
from accrue.llm.ties import rank_ties
from tests.llm.texts import EDGE_CASE_TEXTS, documents, in_small_parts, prose, words


def shingles(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def find_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            [low if root == high else root for root in roots] if low < high else roots
        )
    return roots


def brute_force_clusters(texts, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = find_component_roots(len(texts), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def generate_near_duplicates(max_edits):
    """Generate groups of texts by random word substitutions, spanning the similarity threshold."""
    rng = random.Random(max_edits)
    texts = []
    for group_id, size in enumerate([150, 30, 5, 2, 2, 1, 1]):
        variants = [words(group_id, 100)]
        while len(variants) < size:
            variants.append(list(rng.choice(variants[: rng.choice([1, 5, size])])))
            for _ in range(rng.randint(0, max_edits)):
                variants[-1][rng.randrange(100)] = words(rng.random(), 1)[0]
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One\tTWO",
        " one two\n",
        "É",
        "é",
    ]


@pytest.mark.parametrize(("size", "most_edits"), [(2, 9), (5, 3)])
def test_clusters_match_brute_force(spark, size, most_edits):
    texts = generate_near_duplicates(most_edits)
    with in_small_parts(spark):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
        clusters = cluster_near_duplicates(
            documents(spark, texts),
            MinHashIndex(size),
            block_rows=16,
            cell_bytes=20_000,
        )
    assert sorted(map(tuple, clusters.collect())) == brute_force_clusters(texts, size)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    at_threshold = [f"w{n}" for n in range(101)]
    below_threshold = [f"v{n}" for n in range(102)]
    prefix = prose("start", 50_000)
    long_texts = [
        f"{prefix} {prose(n, count)}" for n, count in enumerate([100, 100, 50_000])
    ]
    texts = [
        *map(
            " ".join,
            [at_threshold, at_threshold[:81], below_threshold, below_threshold[:81]],
        ),
        *long_texts,
    ]
    clusters = cluster_near_duplicates(documents(spark, texts), MinHashIndex(2))
    assert [row.component_id for row in clusters.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


@pytest.mark.parametrize("index", [MinHashIndex(), MinHashIndex(5, 80, 4, 20, 8, 2)])
def test_signatures_within_max_distance_share_a_bucket_key(index):
    rng = np.random.default_rng(0)
    values = rng.integers(0, 1 << index.bits, (500, index.length), np.uint8)
    # Worst case: every chunk except one exceeds the allowed number of mismatches by one.
    shape = (len(values), index.chunks, index.chunk_size)
    mismatches = (rng.random(shape).argsort(axis=2) <= index.chunk_errors).reshape(
        values.shape
    )
    assert not (index.keys(values) == index.keys(values ^ mismatches)).any()
    mismatches[
        np.arange(len(values)), (mismatches * rng.random(values.shape)).argmax(axis=1)
    ] = False
    assert index.are_close(values, values ^ mismatches).all()
    assert (index.keys(values) == index.keys(values ^ mismatches)).any(axis=1).all()


def test_signature_distances_are_binomial():
    index = MinHashIndex(1)
    full_texts, truncated_texts = (
        pa.array(
            [" ".join(f"{n}-{w}" for w in range(size)).encode() for n in range(4000)]
        )
        for size in (50, 40)
    )
    signatures = [
        index.values(index.sketches(texts).field("signature"))
        for texts in (full_texts, truncated_texts)
    ]
    distances = (signatures[0] != signatures[1]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * 255 / 256 * index.length, rel=0.01)
    assert distances.var() == pytest.approx(0.16 * index.length, rel=0.1)
    assert index.miss_probability < 1e-5


def test_rejects_index_with_high_false_negative_rate():
    with pytest.raises(ValueError, match="missed"):
        MinHashIndex(percent=60)


def test_handles_edge_case_ids_duplicate_rows_and_column_name_collisions(spark):
    text_a, text_b, text_c = (prose(n, 50) for n in range(3))
    texts = [text_a, text_a, text_a, text_b, text_b, text_c, "zz", text_c, None, None]
    docs = documents(spark, texts, [1, 1, 2, None, None, 3, 3, 4, 5, 6]).withColumns(
        {name: lit(name) for name in ("row", "node", "kept", "count", "a.b")}
    )
    result_df = drop_near_duplicates(docs)
    assert result_df.columns == docs.columns
    assert Counter(row[:2] for row in result_df.collect()) == Counter(
        [(1, text_a), (None, text_b), (None, text_b), (3, "zz"), (5, None), (6, None)]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[-1], node) for node in nodes[100:]),
    ]
    with Scratch(spark) as scratch:
        component_by_node = dict(
            connected_components(spark.createDataFrame(edges), scratch).collect()
        )
    assert [
        component_by_node.get(node, node) for node in range(300)
    ] == find_component_roots(300, edges)


def test_rank_ties_finds_duplicate_keys_across_partitions(spark):
    keys = [*range(0, 400, 2), *range(0, 400, 3), *[150] * 300]
    df = spark.createDataFrame(list(enumerate(keys)), "row long, key long")
    with in_small_parts(spark), Scratch(spark) as scratch:
        ranked = rank_ties(df, ["key"], ["key"], scratch).collect()
    assert sorted(row.key for row in ranked) == sorted(
        key for key in keys if key % 6 == 0
    )
    ranks = [rank for _, rank in sorted({(row.key, row.rank) for row in ranked})]
    assert ranks == sorted(set(ranks)) and len(ranks) == len(range(0, 400, 6))
