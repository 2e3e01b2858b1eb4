import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array, lit, struct

from accrue.llm.repeats import find_repeats, remove_repeats, remove_spans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    in_small_parts,
    prose,
)


def brute_force_repeats(texts, length):
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans = []
    for data, doc_windows in zip(encoded, windows):
        covered = bytearray(len(data))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                covered[i : i + length] = b"x" * length
        spans.append([match.span() for match in re.finditer(b"x+", covered)])
    return spans


def collect_spans(df):
    return [list(map(tuple, spans)) for spans in collect_by_id(df, "repeats")]


def generate_overlapping_texts(length):
    """Generate texts that share substrings near the length threshold, plus periodic texts."""
    rng = random.Random(length)
    texts = [prose(n, length // 2, "fr") for n in range(10)]
    for n in range(60):
        source = rng.choice(texts)
        size = rng.choice([length * 3 // 4, length - 1, length, length + 1, length * 2])
        start = rng.randrange(max(1, len(source) - size))
        padding = [prose((n, side), rng.choice([0, 3, 30])) for side in "ab"]
        texts.append(source[start : start + size].join(padding))
    at_threshold = prose("exact", length)[:length]
    below_threshold = prose("near", length)[: length - 1]
    periodic = [
        "a" * length,
        "b" * (length + 1),
        "xyz" * length,
        f"{below_threshold}1{below_threshold}2",
    ]
    return [
        *texts,
        at_threshold,
        at_threshold,
        f"<{at_threshold}",
        *periodic,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("length", [9, 200, 400])
def test_repeats_match_brute_force(spark, length):
    texts = generate_overlapping_texts(length)
    with in_small_parts(spark):
        assert collect_spans(
            find_repeats(documents(spark, texts), length)
        ) == brute_force_repeats(texts, length)


def test_handles_high_frequency_passage_and_very_long_text(spark, monkeypatch):
    monkeypatch.setattr("accrue.llm.repeat_ends.ANCHORS_PER_PART", 3)
    passage = prose("common", 90)
    texts = [f"{prose(n, 20)}{passage}{prose(-n, 20)}" for n in range(1, 200)]
    texts.append(
        f"{prose('long', 60_000)} {passage} {'=' * 50_000} {prose('longer', 20_000)}"
    )
    with in_small_parts(spark):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
        assert collect_spans(
            find_repeats(documents(spark, texts))
        ) == brute_force_repeats(texts, 400)


def test_handles_null_and_duplicate_ids_duplicate_rows_and_column_name_collisions(
    spark,
):
    duplicate_text = prose(1, 40)
    passage = prose(2, 40)
    unique_text = prose(3, 40)
    texts = [
        duplicate_text,
        duplicate_text,
        f"<{passage}>",
        f"[{passage}]",
        unique_text,
        None,
        "",
    ]
    docs_df = documents(spark, texts, [1, 1, None, 2, 2, None, 3]).withColumns(
        {
            name: lit(name)
            for name in ("row", "identity", "spans", "repeats", "rest", "a.b")
        }
    )
    result = remove_repeats(docs_df, 100)
    assert result.columns == docs_df.columns
    result = result.collect()
    assert Counter(row[:2] for row in result) == Counter(
        [(None, "<>"), (2, "[]"), (2, unique_text), (None, None), (3, "")]
    )
    assert {row[2:] for row in result} == {tuple(docs_df.columns[2:])}


def test_span_splitting_multibyte_character_removes_bytes_or_whole_character(spark):
    spans = array(struct(lit(2).alias("start"), lit(5).alias("end")))
    columns = [
        remove_spans(lit("aéb☃c"), spans, whole_chars) for whole_chars in (False, True)
    ]
    assert tuple(spark.range(1).select(*columns).first()) == (b"a\xc3\x98\x83c", b"ac")


def test_handles_empty_input_and_no_repeats(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    assert collect_spans(find_repeats(documents(spark, [prose(1, 500), None]))) == [
        [],
        [],
    ]
