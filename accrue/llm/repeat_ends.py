"""Resolve the exact byte boundaries of repeats after suffix ranking.

Two windows can match only if their anchors have the same rank, which means their ranked prefixes
(*cores*) already match. Only the bytes on either side of the core (*flanks*) need to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from accrue.functions.statistics import bind_once
from accrue.llm.arrays import (
    sizes_to_offsets,
    cut,
    flatten_bytes,
    splitmix64_mix,
    numbers,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    iter_text_chunks,
    rebatch_by_group,
)
from accrue.llm.scratch import Scratch
from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

ANCHORS_PER_PART = 1000


def find_repeated_windows(
    anchors_df: DataFrame,
    doc_ids_df: DataFrame,
    texts_df: DataFrame,
    window_length: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the spans of the windows around the given anchors that match another window.

    Identical flanks are deduplicated before comparison. Skewed ranks are split into buckets by
    window hash, and flanks are replicated to every bucket that contains one of their windows.
    """
    bucket_counts_df = anchors_df.groupBy("rank").agg(
        ceil(F.count("*") / ANCHORS_PER_PART).alias("parts")
    )
    anchors_df = anchors_df.join(
        scratch.store(bucket_counts_df.filter("parts > 1")), "rank", "left"
    )
    flanks_df = scratch.store(
        _with_flanks(anchors_df, doc_ids_df, texts_df, window_length)
    )
    flanks = col("flanks")
    slack = col("slack")
    n_buckets = col("parts")

    def get_bucket(offset: Column) -> Column:
        return pmod(
            xxhash64(cut(flanks, offset, length(flanks) - slack + offset)), n_buckets
        )

    buckets = array_distinct(transform(sequence(lit(0), slack), get_bucket))
    repeated_df = (
        flanks_df.groupBy("rank", "name", "parts", "lead", "slack", "flanks")
        .count()
        .withColumn(
            "part", explode(when(n_buckets > 1, buckets).otherwise(array(lit(0))))
        )
        .repartition("rank", "part")
        .sortWithinPartitions("rank", "part")
        .mapInArrow(_compare_windows, "rank long, name long, first int, last int")
    )
    start = col("start")
    return flanks_df.join(repeated_df, ["rank", "name"]).select(
        "doc",
        (start + col("first")).alias("start"),
        (start + col("last") + window_length).alias("end"),
    )


def _with_flanks(
    anchors_df: DataFrame,
    doc_ids_df: DataFrame,
    texts_df: DataFrame,
    window_length: int,
) -> DataFrame:
    """Add each anchor's ``flanks``: ``lead`` bytes precede the core, and each window omits ``slack``."""

    def extract_flanks(data: Column) -> Column:
        def add_flanks(anchor: Column) -> Column:
            left = cut(data, anchor["start"], anchor["core_start"])
            right = cut(data, anchor["core_end"], anchor["end"])
            return anchor.withField("flanks", concat(left, right))

        return transform("anchors", add_flanks)

    anchor_struct = struct(*anchors_df.drop("doc").columns)
    layout_columns = {
        "lead": col("core_start") - col("start"),
        "slack": length("flanks") + col("core_end") - col("core_start") - window_length,
    }
    return (
        anchors_df.groupBy("doc")
        .agg(collect_list(anchor_struct).alias("anchors"))
        .join(doc_ids_df, "doc")
        .join(texts_df, "identity")
        .select("doc", inline(bind_once(col("data"), extract_flanks)))
        .withColumns(layout_columns)
        .filter("slack >= 0")
        .select("doc", "start", "rank", "parts", *layout_columns, "flanks")
        .withColumn("name", xxhash64(*layout_columns, "flanks"))
    )


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, ["rank", "part"]):
        rank, bucket, flank_hash, count = numbers(
            table, "rank", "part", "name", "count"
        )
        flanks, (lead, slack) = table["flanks"].combine_chunks(), numbers(
            table, "lead", "slack"
        )
        chunks = iter_text_chunks(flanks, 1 << 16)
        hashes = np.concatenate(
            [_window_hashes(flanks[c], lead[c], slack[c]) for c in chunks]
        )
        row_idx = offsets_to_parent_indices(sizes_to_offsets(slack + 1))
        offset = concat_ranges(0, slack + 1).astype(np.int32)
        codes = (
            pa.array(
                hashes + offsets_to_parent_indices(run_offsets(rank, bucket))[row_idx]
            )
            .dictionary_encode()
            .indices
        )
        is_repeated = np.bincount(codes, count[row_idx])[codes.to_numpy()] > 1
        row_idx = row_idx[is_repeated]
        offset = offset[is_repeated]
        runs = run_offsets(row_idx)
        first, last = runs[:-1], runs[1:] - 1
        columns = [
            rank[row_idx[first]],
            flank_hash[row_idx[first]],
            offset[first],
            offset[last],
        ]
        yield pa.record_batch(columns, ["rank", "name", "first", "last"])


def _window_hashes(flanks: pa.Array, lead: np.ndarray, slack: np.ndarray) -> np.ndarray:
    """Hash each window by summing the hashes of its (byte, offset from the core) pairs."""
    data, offsets = flatten_bytes(flanks)
    byte_keys = concat_ranges(-lead, np.diff(offsets)) << 9 | 256 | data
    prefix_sums = sizes_to_offsets(
        splitmix64_mix(byte_keys.view(np.uint64)).view(np.int64)
    )
    return (
        prefix_sums[concat_ranges(offsets[1:] - slack, slack + 1)]
        - prefix_sums[concat_ranges(offsets[:-1], slack + 1)]
    )
