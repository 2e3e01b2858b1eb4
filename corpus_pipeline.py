"""Turn raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the input
schema. The language and toxicity classifiers are trained on the labelled tables in ``sf_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from accrue.llm.bpe import Tokenizer
from accrue.llm.jobs import train_language_profiles, train_toxicity_model, read_source
from accrue.llm.language import filter_by_language
from accrue.llm.near_duplicates import drop_near_duplicates
from accrue.llm.packing import pack_documents
from accrue.llm.repeats import remove_repeats
from accrue.llm.toxicity import drop_toxic
from accrue.runtime import materialize

# Low enough to catch a 50-word passage, even if the words are short.
MIN_REPEAT_BYTES = 200


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is unrecognized or whose text is null or empty."""
    return filter_by_language(docs, train_language_profiles(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are scored like any other."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact or near duplicates, and drop duplicate rows.

    Documents with a null id or no words are not clustered and are always retained.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, drop documents left empty by that, and recompute ``n_chars``."""
    deduplicated_docs = remove_repeats(docs, MIN_REPEAT_BYTES)
    return deduplicated_docs.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the pieces with their token ids.

    A null text is encoded as a single end token.
    """
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_source(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
