"""Cluster near-duplicate documents using a multi-index Hamming join on MinHash signatures.

Documents that share an index key form a *bucket*. Every pair in a bucket is a candidate, but only
pairs that would merge two groups matter, so a bucket's pairs are never fully materialized:

1. Deduplicate documents with identical shingle sets.
2. Compare each document with the representative (smallest id) of each of its buckets. This alone
   connects most of a near-duplicate group, in time linear in the group's size.
3. In buckets that still contain multiple groups, compare all cross-group signatures, tile by tile.
   When two signatures are close, compare the document with the matching cell of the other group.

Every edge is verified on the full shingle sets, and every pair within the signature distance
threshold is covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from accrue.llm.arrays import (
    iter_bounded_slices,
    sizes_to_offsets,
    numbers,
    apply_text_kernel,
    concat_ranges,
    run_offsets,
    utf8_bytes,
    rebatch_by_group,
)
from accrue.llm.components import connected_components
from accrue.llm.scratch import Scratch
from accrue.llm.signatures import SKETCH_SCHEMA, MinHashIndex
from accrue.llm.ties import rank_ties
from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_SET_HASH_COLUMNS = ["set_high", "set_low"]
# A cell is a partition of a group that is small enough for one task to compare texts against.
_CELL_KEYS = ["group", "cell"]
_TILE_KEYS = ["key", "low_block", "high_block"]
# Added to each document's byte size to get its weight. This also bounds the row count of a cell.
_ROW_OVERHEAD_BYTES = 1000
_PAIR_BATCH_SIZE = 1 << 13


def cluster_near_duplicates(
    docs: DataFrame,
    index: MinHashIndex = MinHashIndex(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 1000,
    cell_bytes: int = 1 << 21,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    that is the row's own id. Null texts and texts without words match nothing. Rows with a null id
    also match nothing, and are kept with a null component. Rows that share an id are treated as one
    document with the edges of all its texts. Other columns are ignored, and empty input gives empty
    output. ``block_rows`` and ``cell_bytes`` only bound the work per task.
    """
    docs = docs.select(
        col(id_column).cast("long").alias("node"),
        col(text_column).cast("string").alias("text"),
    )
    with Scratch(docs.sparkSession) as scratch:
        weight = (
            coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
        )
        sketch = apply_text_kernel(index.sketches, SKETCH_SCHEMA, "text")
        with_sketch = docs.select(
            "node", weight.alias("weight"), sketch.alias("sketch")
        )
        sketches = scratch.store(with_sketch.select("node", "weight", "sketch.*"))
        valid_sketches = sketches.filter("n_shingles > 0 and node is not null")
        distinct_sets = scratch.store(
            valid_sketches.groupBy(*_SET_HASH_COLUMNS, "signature").agg(
                F.min("node").alias("node"), F.max("weight").alias("weight")
            )
        )
        representatives = distinct_sets.select(
            *_SET_HASH_COLUMNS, col("node").alias("other")
        )
        exact_edges = (
            valid_sketches.join(representatives, _SET_HASH_COLUMNS)
            .select("node", "other")
            .filter("node != other")
        )

        bucket_keys = distinct_sets.select("node", "signature").mapInArrow(
            partial(_emit_bucket_keys, index), "key long, node long"
        )
        buckets = rank_ties(bucket_keys, ["key"], ["key", "node"], scratch).drop("rank")
        candidates = docs.join(buckets.select("node").distinct(), "node", "left_semi")
        texts = scratch.store(
            candidates.select("node", utf8_bytes("text").alias("text"))
        )
        verify = partial(_verify_candidates, texts, index, cell_bytes, scratch)

        probes = scratch.store(
            _match_bucket_representatives(buckets, distinct_sets, index, scratch)
        )
        singleton_cells = probes.select(
            *_CELL_KEYS, col("group").alias("node")
        ).distinct()
        roots = connected_components(
            scratch.store(verify(probes, singleton_cells).union(exact_edges)), scratch
        )

        cells = scratch.store(_assign_cells(distinct_sets, roots, cell_bytes, scratch))
        probes = scratch.store(
            _find_cross_group_candidates(buckets, cells, index, block_rows, scratch)
        )
        if not probes.isEmpty():
            edges = scratch.store(verify(probes, cells))
            if not edges.isEmpty():
                roots = connected_components(roots.union(edges), scratch)

        component_id = coalesce("root", "node")
        return scratch.keep(
            sketches.join(roots, "node", "left").select(
                col("node").alias(id_column),
                "n_shingles",
                component_id.alias("component_id"),
                col("root").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    index: MinHashIndex = MinHashIndex(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` group, unchanged.

    If several rows share that id, keep one whose text sorts last. Rows with a null id are all kept.
    """
    rows = docs.select(
        col(id_column).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    text = col("row")[text_column]
    groups = cluster_near_duplicates(rows.select("doc_id", text.alias("text")), index)
    id_counts = groups.groupBy("doc_id", "kept").count().dropna()
    unique_rows = rows.join(
        id_counts.filter("count > 1 or not kept"), "doc_id", "left_anti"
    )
    duplicate_ids = id_counts.filter("count > 1 and kept")
    if duplicate_ids.isEmpty():
        return unique_rows.select("row.*")
    deduplicated_rows = (
        rows.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", struct(text)).alias("row"))
    )
    return unique_rows.unionByName(deduplicated_rows).select("row.*")


def _emit_bucket_keys(
    index: MinHashIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            rows = batch[start : start + 1000]
            keys = index.keys(index.values(rows["signature"]))
            nodes = np.repeat(rows["node"].to_numpy(), keys.shape[1])
            yield pa.record_batch({"key": keys.ravel(), "node": nodes})


def _match_bucket_representatives(
    buckets: DataFrame, distinct_sets: DataFrame, index: MinHashIndex, scratch: Scratch
) -> DataFrame:
    """Pair each document with those of its bucket representatives that have a close signature.

    Each representative is treated as a single-document cell.
    """

    def are_close(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(index.are_close(index.values(left), index.values(right)))

    representatives = scratch.store(
        buckets.groupBy("key").agg(F.min("node").alias("group"))
    )
    group_signatures = distinct_sets.select(
        col("node").alias("group"), col("signature").alias("other")
    )
    return (
        buckets.join(representatives, "key")
        .filter(col("node") != col("group"))
        .select("node", "group")
        .distinct()
        .join(distinct_sets, "node")
        .join(group_signatures, "group")
        .filter(arrow_udf(are_close, "boolean")("signature", "other"))
        .select("group", lit(0).cast("long").alias("cell"), "node", "weight")
    )


def _assign_cells(
    distinct_sets: DataFrame, roots: DataFrame, cell_bytes: int, scratch: Scratch
) -> DataFrame:
    grouped = distinct_sets.join(roots, "node", "left").withColumn(
        "group", coalesce("root", "node")
    )
    group_weights = scratch.store(
        grouped.groupBy("group").agg(F.sum("weight").alias("group_weight"))
    )
    cell = _node_salt(ceil(col("group_weight") / cell_bytes))
    return grouped.join(group_weights, "group").select(
        "group", cell.alias("cell"), "group_weight", "node", "weight", "signature"
    )


def _find_cross_group_candidates(
    buckets: DataFrame,
    cells: DataFrame,
    index: MinHashIndex,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Pair each document with the cells of other groups that contain a close signature.

    Large buckets are salted into blocks, and a tile is a pair of blocks. The bucket's largest group
    is isolated in its own blocks, which do not need to be compared with each other.
    """
    members = scratch.store(buckets.join(cells.select("node", "group"), "node"))
    bucket_size = col("size")
    largest_group = col("largest")
    n_isolated = when(bucket_size > block_rows, largest_group["count"]).otherwise(0)
    multi_group_buckets = (
        members.groupBy("key", "group")
        .count()
        .groupBy("key")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "group")).alias("largest"),
        )
        .filter(bucket_size > largest_group["count"])
        .select(
            "key",
            when(n_isolated > 0, largest_group["group"]).alias("group_apart"),
            ceil((bucket_size - n_isolated) / block_rows).alias("blocks"),
            ceil(n_isolated / block_rows).alias("blocks_apart"),
        )
    )
    n_blocks = col("blocks")
    n_isolated_blocks = col("blocks_apart")
    is_isolated = col("group") == col("group_apart")
    block = when(is_isolated, n_blocks + _node_salt(n_isolated_blocks)).otherwise(
        _node_salt(n_blocks)
    )
    n_partner_blocks = when(is_isolated, n_blocks).otherwise(
        n_blocks + n_isolated_blocks
    )
    on_diagonal = col("block") == col("partner")
    tiles = (
        members.join(scratch.store(multi_group_buckets), "key")
        .select("key", "node", block.alias("block"), n_partner_blocks.alias("partners"))
        .join(cells, "node")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .select(
            "key",
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
            # Each row is compared with the tile's rows that have a later (turn, party) sort key.
            # On diagonal tiles, smaller groups sort first, so they become the probe side and are
            # shuffled to the larger group's cells.
            when(on_diagonal, col("group_weight"))
            .otherwise(col("block"))
            .alias("turn"),
            when(on_diagonal, col("group")).otherwise(0).alias("party"),
            *cells.drop("group_weight").columns,
        )
    )
    return (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "turn", "party")
        .mapInArrow(
            partial(_join_tiles, index), "group long, cell long, node long, weight long"
        )
        .distinct()
    )


def _join_tiles(
    index: MinHashIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_group(batches, _TILE_KEYS):
        key, group, cell, node, weight = numbers(
            rows, "key", *_CELL_KEYS, "node", "weight"
        )
        signatures = index.values(rows["signature"])
        tile_end = _run_ends(*numbers(rows, *_TILE_KEYS))
        sort_key_end = _run_ends(tile_end, *numbers(rows, "turn", "party"))
        pair_counts = tile_end - sort_key_end
        for chunk in iter_bounded_slices(
            sizes_to_offsets(pair_counts), _PAIR_BATCH_SIZE
        ):
            left = np.repeat(np.arange(chunk.start, chunk.stop), pair_counts[chunk])
            right = concat_ranges(sort_key_end[chunk], pair_counts[chunk])
            is_candidate = (group[left] != group[right]) & index.are_close(
                signatures[left], signatures[right]
            )
            left = left[is_candidate]
            right = right[is_candidate]
            is_first_shared_key = (
                index.first_shared_key(signatures[left], signatures[right]) == key[left]
            )
            if is_first_shared_key.any():
                candidates = np.stack(
                    [group[right], cell[right], node[left], weight[left]]
                )[:, is_first_shared_key]
                yield pa.record_batch(
                    list(np.unique(candidates, axis=1)), [*_CELL_KEYS, "node", "weight"]
                )


def _verify_candidates(
    texts: DataFrame,
    index: MinHashIndex,
    cell_bytes: int,
    scratch: Scratch,
    probes: DataFrame,
    cells: DataFrame,
) -> DataFrame:
    """Return an edge from each probe to one document in its target cell, if any is similar enough."""
    n_parts = least(ceil(F.sum("weight") / cell_bytes), count("*"))
    part_counts = scratch.store(probes.groupBy(*_CELL_KEYS).agg(n_parts.alias("parts")))
    probe_side = probes.join(part_counts, _CELL_KEYS).select(
        *_CELL_KEYS,
        _node_salt(col("parts")).alias("part"),
        "node",
        lit(True).alias("probes"),
    )
    all_parts = explode(sequence(lit(0), col("parts") - 1))
    build_side = cells.join(part_counts, _CELL_KEYS).select(
        *_CELL_KEYS, all_parts, "node", lit(False)
    )

    def compare_sets(rows: pa.Table) -> pa.Table:
        return _compare_shingle_sets(index, rows.sort_by("probes"))

    return (
        probe_side.union(build_side)
        .join(texts, "node")
        .groupBy(*_CELL_KEYS, "part")
        .applyInArrow(compare_sets, "node long, other long")
    )


def _compare_shingle_sets(index: MinHashIndex, rows: pa.Table) -> pa.Table:
    node, is_probe = numbers(rows, "node", "probes")
    shingles, offsets = index.shingles(rows["text"].combine_chunks())
    build_offsets = offsets[: np.count_nonzero(~is_probe) + 1]
    vocabulary, shingle_ids = np.unique(
        shingles[: build_offsets[-1]], return_inverse=True
    )
    edges = []
    for probe_row in np.flatnonzero(is_probe & (np.diff(offsets) > 0)):
        probe_shingles = shingles[offsets[probe_row] : offsets[probe_row + 1]]
        positions = np.searchsorted(vocabulary, probe_shingles)
        is_shared = np.zeros(len(vocabulary), bool)
        is_shared[
            positions[vocabulary.take(positions, mode="clip") == probe_shingles]
        ] = True
        n_shared = np.diff(sizes_to_offsets(is_shared[shingle_ids])[build_offsets])
        is_match = 100 * n_shared >= index.percent * (
            len(probe_shingles) + np.diff(build_offsets) - n_shared
        )
        if is_match.any():
            edges.append((probe_row, is_match.argmax()))
    endpoints = node[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})


def _node_salt(n_salts: Column) -> Column:
    return pmod(xxhash64("node"), n_salts)


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    offsets = run_offsets(*columns)
    return np.repeat(offsets[1:], np.diff(offsets))
