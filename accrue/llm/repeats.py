"""Find and remove duplicate substrings using prefix doubling over a sparse suffix array.

A *window* is a substring of ``min_length`` bytes within a document. A byte is repeated if it is
part of a window that also occurs at another position.

1. Sample suffixes. Each window selects one suffix based on its content, its *anchor* (minimizer):
   the position with the smallest hash among its leading bytes. Identical windows therefore have
   matching anchors at the same offset, and adjacent windows usually share an anchor.
2. Sort the suffixes by a short prefix, then repeatedly by the pair of their own rank and the rank
   of the suffix at the end of their ranked prefix (Manber and Myers, 1993). Each round doubles the
   prefix length, assigns new ranks and drops suffixes that have become unique.
3. Suffixes that are still tied beyond ``min_length`` are repeats. Resolve the few remaining bytes
   at each end of a repeat by comparing the windows around anchors of equal rank.

There are no false negatives. Prefixes and windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from accrue.functions.statistics import bind_once
from accrue.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_GAMMA,
    cut,
    flatten_bytes,
    splitmix64_mix,
    numbers,
    sliding_uint64,
    offsets_to_parent_indices,
    apply_text_kernel,
    run_offsets,
    struct_array,
    utf8_bytes,
    rebatch_by_group,
)
from accrue.llm.repeat_ends import find_repeated_windows
from accrue.llm.scratch import Scratch
from accrue.llm.ties import rank_ties
from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# A suffix anchors the windows that start between ``max_offset`` and ``min_offset`` bytes before its
# ``position``. These three values go through many sorts, so they are bit-packed into ``place``.
_OFFSET_BITS = 16
_OFFSET_MASK = (1 << _OFFSET_BITS) - 1
_SUFFIX_KEYS = ["doc", "place"]
_SUFFIX_TYPE = "array<struct<place:long, prefix:long>>"
_PAIR_SCHEMA = "doc long, place long, length int, own_rank long, next_rank long"
_SPAN_COLUMNS = ["doc", "start", "end"]
_CHUNK_SIZE = 1 << 15


def find_repeats(
    docs: DataFrame,
    min_length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``repeats`` column of sorted, maximal ``(start, end)`` spans of repeated bytes.

    All occurrences are reported, including overlapping ones and those within a single document.
    Null and short texts have no repeats. Each row is a separate document even if its id is null or
    duplicated, so duplicate rows count as repeats of each other. An existing ``repeats`` column is
    replaced, and empty input returns an empty DataFrame.
    """
    sampling = _SuffixSampling(min_length)
    doc_key = struct(
        xxhash64(id_column).alias("id"), xxhash64(text_column).alias("text")
    )
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        with Scratch(spark) as previous_scratch, Scratch(spark) as current_scratch:
            sampled_df = previous_scratch.store(
                docs.select(
                    doc_key.alias("identity"),
                    apply_text_kernel(
                        sampling.suffixes, _SUFFIX_TYPE, text_column
                    ).alias("suffixes"),
                ).withColumn("doc", monotonically_increasing_id())
            )
            doc_ids_df = scratch.store(
                sampled_df.groupBy("identity").agg(F.min("doc").alias("doc"))
            )
            suffixes_df = sampled_df.select("doc", inline("suffixes"))
            candidates_df, extended_df = _run_prefix_doubling(
                suffixes_df, sampling, previous_scratch, current_scratch
            )
            confirmed_df = extended_df.filter(
                col("core_end") - col("core_start") >= min_length
            ).select("doc", "core_start", "core_end", lit(None))
            spans_df = scratch.store(
                _merge_spans(
                    candidates_df.select(*_SPAN_COLUMNS, "rank").union(confirmed_df)
                )
            )
            unresolved_ranks_df = scratch.store(
                spans_df.select("rank").dropna().distinct()
            )
            unresolved_anchors_df = scratch.store(
                candidates_df.join(unresolved_ranks_df, "rank", "left_semi")
            )

        texts_df = docs.select(
            doc_key.alias("identity"), utf8_bytes(text_column).alias("data")
        )
        resolved_df = find_repeated_windows(
            unresolved_anchors_df, doc_ids_df, texts_df, min_length, scratch
        )
        merged_df = _merge_spans(
            spans_df.filter("rank is null").unionByName(
                resolved_df, allowMissingColumns=True
            )
        )
        sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        doc_spans_df = scratch.keep(
            merged_df.groupBy("doc")
            .agg(sorted_spans)
            .join(doc_ids_df, "doc")
            .drop("doc")
        )

    keyed_df = docs.select(struct("*").alias("row"), doc_key.alias("identity"))
    repeats = coalesce("spans", array().cast(doc_spans_df.schema["spans"].dataType))
    joined_df = keyed_df.join(doc_spans_df, "identity", "left")
    return joined_df.select(
        col("row").withField("repeats", repeats).alias("row")
    ).select("row.*")


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all repeated spans from each text and drop documents that become empty.

    A character is removed if any of its bytes is repeated. Texts without repeats (including null
    and empty ones) and all other columns are unchanged. See ``find_repeats`` for other edge cases.
    """
    wrapped_df = docs.select(
        struct("*").alias("row"),
        col(id_column).alias("doc_id"),
        col(text_column).alias("text"),
    )
    deduplicated_text = remove_spans(
        col("text"), col("repeats"), whole_characters=True
    ).cast("string")
    has_no_repeats = size("repeats") == 0
    text = when(has_no_repeats, col("text")).otherwise(deduplicated_text)
    retained_texts = F.filter(array(text), lambda x: has_no_repeats | (x != ""))
    return (
        find_repeats(wrapped_df, min_length)
        .select("row", explode(retained_texts).alias("rest"))
        .select(col("row").withField(text_column, col("rest")).alias("row"))
        .select("row.*")
    )


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` outside ``spans``, optionally dropping partial characters."""

    def concat_remaining(data: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(F.length(data)))
        if whole_characters:
            starts = transform(
                starts, lambda offset: _nearest_char_boundary(data, offset, 3)
            )
            ends = transform(
                ends, lambda offset: _nearest_char_boundary(data, offset, -3)
            )
        parts = zip_with(
            starts, ends, lambda start, end: cut(data, start, end).cast("string")
        )
        return array_join(parts, "").cast("binary")

    return bind_once(utf8_bytes(text), concat_remaining)


@dataclass(frozen=True)
class _SuffixSampling:
    """Samples the suffixes to rank and pairs each with its successor for prefix doubling."""

    min_length: int

    def __post_init__(self) -> None:
        if not 4 <= self.min_length <= 400_000:
            raise ValueError("min_length must be from 4 to 400,000")

    @property
    def spacing(self) -> int:
        """Number of leading positions in a window that are candidates for its anchor."""
        return max(1, self.min_length * 4 // 25)

    @property
    def room(self) -> int:
        """Minimum number of bytes from a window's anchor to the end of the window."""
        return self.min_length - self.spacing + 1

    @property
    def first_length(self) -> int:
        return self.room // 4

    def suffixes(self, texts: pa.Array) -> pa.Array:
        data, doc_offsets = flatten_bytes(texts)
        byte_ngrams = sliding_uint64(data)
        position, first_window = self._anchors(byte_ngrams)
        last_window = np.append(first_window, len(data))[1:] - 1
        doc_idx = np.searchsorted(doc_offsets, position, "right") - 1
        doc_start = doc_offsets[doc_idx]
        doc_end = doc_offsets[doc_idx + 1]
        in_bounds = (last_window >= doc_start) & (
            position + self.first_length <= doc_end
        )
        is_valid = in_bounds & (doc_end - doc_start >= self.min_length)
        position = position[is_valid]
        first_window = first_window[is_valid]
        last_window = last_window[is_valid]
        doc_start = doc_start[is_valid]

        prefix_hash = np.zeros(len(position), np.uint64)
        for offset in range(0, self.first_length, 8):
            mask = BYTE_MASKS[min(8, self.first_length - offset)]
            prefix_hash = splitmix64_mix(
                prefix_hash + (byte_ngrams[position + offset] & mask)
            )
        packed_position = position - doc_start
        for distance in (
            position - np.maximum(first_window, doc_start),
            position - last_window,
        ):
            packed_position = packed_position << _OFFSET_BITS | distance
        structs = struct_array(place=packed_position, prefix=prefix_hash.view(np.int64))
        return pa.ListArray.from_arrays(np.searchsorted(position, doc_offsets), structs)

    def _anchors(self, byte_ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's position and the start of the first window that selects it."""
        # Anchor selection must not depend on bytes beyond the initial ranked prefix.
        mask = BYTE_MASKS[min(8, self.first_length - self.spacing + 1)]
        anchor_chunks = [np.zeros((2, 0), np.int64)]
        for chunk_start in range(0, len(byte_ngrams), _CHUNK_SIZE):
            hashes = (
                byte_ngrams[chunk_start : chunk_start + _CHUNK_SIZE + self.spacing]
                & mask
            ) * GOLDEN_GAMMA
            minimizers = hashes & ~BYTE_MASKS[4] | np.arange(
                len(hashes), dtype=np.uint64
            )
            width = 1
            while step := min(width, self.spacing - width):
                minimizers[:-step] = np.minimum(minimizers[:-step], minimizers[step:])
                width += step
            first_window = run_offsets(minimizers[:_CHUNK_SIZE])[:-1]
            anchor_chunks.append(
                chunk_start
                + np.stack(
                    [
                        (minimizers[first_window] & BYTE_MASKS[4]).view(np.int64),
                        first_window,
                    ]
                )
            )
        position, first_window = np.concatenate(anchor_chunks, axis=1)
        unique_idx = run_offsets(position)[:-1]
        return position[unique_idx], first_window[unique_idx]

    def pair_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pair each suffix with its successor. A unique successor makes the pair unique, so skip it."""
        for table in rebatch_by_group(batches, ["doc"]):
            doc, packed_position, rank, length = numbers(
                table, *_SUFFIX_KEYS, "rank", "length"
            )
            max_offset = packed_position >> _OFFSET_BITS & _OFFSET_MASK
            min_offset = packed_position & _OFFSET_MASK
            position = _doc_base_offsets(doc) + (packed_position >> 2 * _OFFSET_BITS)
            window_start = position + length - self.spacing + 1
            successor = (
                np.searchsorted(position - max_offset, window_start, "right") - 1
            )
            pair_columns = {
                "length": (position[successor] + length[successor] - position).astype(
                    np.int32
                ),
                "own_rank": rank,
                "next_rank": rank[successor],
            }
            pairs = pa.table(
                {name: table[name] for name in _SUFFIX_KEYS} | pair_columns
            )
            yield from pairs.filter(
                (position - min_offset)[successor] >= window_start
            ).to_batches()


def _run_prefix_doubling(
    suffixes_df: DataFrame,
    sampling: _SuffixSampling,
    previous_scratch: Scratch,
    current_scratch: Scratch,
) -> list[DataFrame]:
    """Return the tied suffixes of the last round whose prefixes fit their windows, and of the next.

    Each row has the span of its ranked prefix (the *core*) and the span of its windows. Only the
    two most recent rounds are kept on disk.
    """
    prefix_length = sampling.first_length
    tied_df = rank_ties(
        suffixes_df, ["prefix"], _SUFFIX_KEYS, current_scratch
    ).withColumn("length", lit(prefix_length))
    while prefix_length <= sampling.room and not (previous_df := tied_df).isEmpty():
        previous_scratch, current_scratch = current_scratch, previous_scratch
        current_scratch.clear()
        sorted_df = previous_df.repartition("doc").sortWithinPartitions(*_SUFFIX_KEYS)
        pairs_df = sorted_df.mapInArrow(sampling.pair_up, _PAIR_SCHEMA)
        tied_df = rank_ties(
            pairs_df,
            ["own_rank", "next_rank", "length"],
            [*_SUFFIX_KEYS, "length"],
            current_scratch,
        )
        prefix_length *= 2

    position = shiftright("place", 2 * _OFFSET_BITS)
    span_columns = {
        "start": position - shiftright("place", _OFFSET_BITS).bitwiseAND(_OFFSET_MASK),
        "end": position - col("place").bitwiseAND(_OFFSET_MASK) + sampling.min_length,
        "core_start": position,
        "core_end": position + col("length"),
    }
    columns = [
        "doc",
        "rank",
        *[offset.cast("int").alias(name) for name, offset in span_columns.items()],
    ]
    return [df.select(*columns) for df in (previous_df, tied_df)]


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge confirmed spans (null ``rank``) and drop the candidate spans they cover."""
    sorted_df = spans_df.repartition("doc").sortWithinPartitions("doc", "start", "rank")
    return sorted_df.mapInArrow(
        _merge_sorted_spans, "doc long, start int, end int, rank long"
    )


def _merge_sorted_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, ["doc"]):
        doc, start, end = numbers(table, "doc", "start", "end")
        base_offset = _doc_base_offsets(doc)
        start = base_offset + start
        end = base_offset + end
        is_confirmed = table["rank"].is_null().to_numpy()
        running_max_end = np.maximum.accumulate(np.where(is_confirmed, end, -1))
        is_run_start = is_confirmed & (start > np.append(-1, running_max_end[:-1]))
        runs = run_offsets(np.cumsum(is_run_start))
        run_end = np.repeat(running_max_end[runs[1:] - 1], np.diff(runs))
        merged_end = (np.where(is_confirmed, run_end, end) - base_offset).astype(
            np.int32
        )
        merged = table.set_column(2, "end", pa.array(merged_end))
        yield from merged.filter(is_run_start | (end > run_end)).to_batches()


def _doc_base_offsets(doc: np.ndarray) -> np.ndarray:
    """Return base offsets that shift sorted documents into ordered, non-adjacent position ranges."""
    return offsets_to_parent_indices(run_offsets(doc)) << 32


def _nearest_char_boundary(data: Column, position: Column, max_shift: int) -> Column:
    """Return the nearest UTF-8 character boundary, searching in the direction of ``max_shift``."""

    def is_char_boundary(offset: Column) -> Column:
        return ~cut(data, offset, offset + 1).between(lit(b"\x80"), lit(b"\xbf"))

    return F.filter(sequence(position, position + max_shift), is_char_boundary)[0]
