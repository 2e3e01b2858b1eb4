"""Helpers for generating synthetic test texts and DataFrames."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th er ing on an re ed st ly wh ou ea".split(),
    "fr": "eau oi é ment que ier aux ç è ai elle tre".split(),
    "de": "sch ung keit ei ü ch tz ä ge ver lich ß".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "naïve ☃ 😀 文字",
    "\x00\u00a0\u2028",
]


def words(seed: object, count: int, language: str = "en") -> list[str]:
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def prose(seed: object, count: int, language: str = "en") -> str:
    """Generate a text of ``count`` words, in sentences averaging about twelve words."""
    rng = random.Random(repr(seed))
    punctuation = rng.choices(["", ",", "."], [10, 1, 1], k=count)
    return " ".join(
        word + mark for word, mark in zip(words(seed, count, language), punctuation)
    )


def documents(
    spark: SparkSession,
    texts: list[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def collect_by_id(df: DataFrame, column: str, id_column: str = "doc_id") -> list:
    return [row[0] for row in df.orderBy(id_column).select(column).collect()]


@contextmanager
def in_small_parts(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to split groups across Arrow batches and partitions, as it would at scale."""
    overrides = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
