"""Jobs that run each operator with production settings on a full table in a source directory.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Jobs report large outputs such as token ids as digests; call the operators
directly for the full values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from accrue.llm.arrays import utf8_bytes
from accrue.llm.bpe import Tokenizer
from accrue.llm.extraction import extract_main_text
from accrue.llm.language import LanguageProfiles
from accrue.llm.near_duplicates import cluster_near_duplicates
from accrue.llm.packing import pack_documents
from accrue.llm.quality import BASE_THRESHOLDS, assess_quality
from accrue.llm.repeats import find_repeats, remove_spans
from accrue.llm.search import quantize, top_k
from accrue.llm.signatures import MinHashIndex
from accrue.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, train_classifier
from accrue.llm.urls import UrlRule, classify_url

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_source(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def train_language_profiles(spark: SparkSession, source_dir: str) -> LanguageProfiles:
    """Fit language profiles on the documents, holding out one fifth."""
    return LanguageProfiles.fit(
        read_source(spark, source_dir, "documents").filter(~_in_fold(0, 5))
    )


def train_toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, holding out one third."""
    labels = read_source(spark, source_dir, "labels").filter(~_in_fold(1, 3))
    return train_classifier(read_source(spark, source_dir, "documents"), labels)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = read_source(spark, source_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_source(spark, source_dir, "documents"), Tokenizer.load()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = train_toxicity_model(spark, source_dir).score("text")
    return (
        read_source(spark, source_dir, "documents")
        .select("doc_id", _in_fold(1, 3).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching rule or terms."""
    pages = read_source(spark, source_dir, "pages")
    classified = pages.select("page_id", classify_url("url", URL_RULES).alias("judged"))
    return classified.select("page_id", "judged.*").withColumn(
        "terms", array_join("terms", ",")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 neighbors of every 20th embedding, by quantized inner product."""
    vectors = read_source(spark, source_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("embedding")
    )
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    round_trip = Tokenizer.load().round_trip("text").alias("coded")
    ids_csv = array_join(col("coded.ids").cast("array<string>"), ",")
    return (
        read_source(spark, source_dir, "documents")
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            size("coded.ids").cast("long").alias("n_tokens"),
            sha2(ids_csv, 256).alias("ids_sha256"),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's basic text statistics and the quality thresholds it fails."""
    base_threshold_names = lit([threshold.name for threshold in BASE_THRESHOLDS])
    return (
        assess_quality(
            read_source(spark, source_dir, "documents").select("doc_id", "text")
        )
        .select("doc_id", "quality.*")
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            arrays_overlap("failed", base_threshold_names).alias("base_failed"),
            "kept",
            array_join("failed", ",").alias("failed"),
        )
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each document's duplicate spans of 400+ bytes and hash the remaining text."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    removed_bytes = aggregate(
        "repeats", lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return find_repeats(docs).select(
        "doc_id",
        length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(remove_spans(col("text"), col("repeats")), 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's predicted language, score and holdout flag."""
    prediction = train_language_profiles(spark, source_dir).identify("text")
    return read_source(spark, source_dir, "documents").select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 80%."""
    docs = read_source(spark, source_dir, "documents")
    return cluster_near_duplicates(docs, MinHashIndex(shingle_words=2))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
