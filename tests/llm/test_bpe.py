import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from accrue.llm.bpe import Tokenizer
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, prose, words

FRAGMENTS = [
    *"'s 't 're 've 'm 'll 'd ' 'S s l r e the a aa 1 23 . ... <| |> <|endoftext|>".split(),
    *"½é文😀",
    *[" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\u00a0", "\u3000", "\u0301"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=20))
def test_token_ids_match_reference_tokenizer(tokenizer, library_ids, texts):
    encoded = tokenizer.encode_array(pa.array([text.encode() for text in texts]))
    assert encoded.to_pylist() == list(map(library_ids, texts))


def test_encoding_matches_reference_across_unicode_planes(tokenizer, library_ids):
    code_points = [*range(0x3100), *range(0xE000, 0x110000, 97)]
    text = "".join(
        f"{chr(code_point)}'s a{chr(code_point)} " for code_point in code_points
    )
    assert tokenizer.encode_array(pa.array([text.encode()])).to_pylist() == [
        library_ids(text)
    ]


def test_round_trips_edge_case_and_long_texts(spark, tokenizer, library_ids):
    long_runs = ["".join(words("long", 20_000)), "a" * 30_001, " " * 5000, "=" * 4096]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_runs,
        prose(1, 100_000, "fr"),
        "a<|endoftext|>b",
        "same",
        "same",
    ]
    docs = documents(spark, texts).withColumn("ids", lit("clashes"))
    result_df = docs.withColumn("ids", tokenizer.encode("text")).withColumns(
        {"decoded": tokenizer.decode("ids"), "both": tokenizer.round_trip("text")}
    )
    for text, row in zip(texts, result_df.orderBy("doc_id").collect(), strict=True):
        assert (
            (row.ids, row.decoded) == tuple(row.both) == (library_ids(text), text or "")
        )


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer, library_tokenizer):
    rng = random.Random(0)
    id_lists = [rng.choices(range(limit), k=20) for limit in [256, 50_300] * 100] + [
        [],
        [50_256],
    ]
    df = spark.createDataFrame(
        list(enumerate([*id_lists, None, [None, -1, 64]])),
        "doc_id long, ids array<int>",
    )
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert collect_by_id(df.withColumn("text", tokenizer.decode("ids")), "text") == [
        *expected,
        "",
        "a",
    ]


def test_handles_empty_input_and_empty_texts(spark, tokenizer):
    for texts in ([], [None, ""]):
        rows = documents(spark, texts).select(tokenizer.round_trip("text")).collect()
        assert [tuple(row[0]) for row in rows] == [([], "")] * len(texts)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
