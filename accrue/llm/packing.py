"""Pack documents into training sequences in order, using minimum-cost split points.

Documents are tokenized and concatenated in id order. Dynamic programming selects the split points
that minimise padding plus a penalty for each split inside a document. The token stream is packed in
blocks of a few megabytes, which adds less than 0.1% more sequences and lets Spark process the
blocks in parallel. Block boundaries depend only on the data, so the output is deterministic.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from accrue.llm.arrays import (
    binary_array,
    numbers,
    concat_ranges,
    run_offsets,
    utf8_bytes,
    rebatch_by_group,
)
from accrue.llm.bpe import CHUNK_BYTES, Tokenizer
from accrue.operators.ordering import add_running_totals
from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Shards are id ranges. Their number is capped so that the shard boundaries stay small enough to
# broadcast; past the cap, each shard holds multiple blocks.
_MAX_SHARDS = 1 << 20
_MAX_SEQUENCES_PER_SHARD = 1 << 32
# Added to each document's size in bytes, which also limits the number of documents per block.
_ROW_OVERHEAD = 8
_SENTENCE_END = re.compile(r"""(?:[.!?]["')\]]*|\n|。|！|？)\Z""".encode())
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and split penalties, with penalties measured in padding tokens.

    Splitting between documents has no penalty. A sentence can be split every ``stride`` tokens at
    the higher ``truncation_penalty``, so text without sentence boundaries can still be packed.
    """

    length: int = 1024
    end_id: int = 0
    sentence_penalty: int = 6
    truncation_penalty: int = 24
    stride: int = 32

    def __post_init__(self) -> None:
        if self.length < 1 or self.stride < 1:
            raise ValueError("length and stride must be positive")


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    packing: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece of a document within a sequence.

    A piece covers ``length`` tokens from position ``start`` in its document. The document has
    ``doc_tokens`` tokens, including a trailing ``end_id``. The piece is placed at ``offset`` in
    sequence ``sequence_id``, and ``ids`` holds its tokens as little-endian uint32 values. Sequence
    ids increase with the integer document ids but are not consecutive.

    Null or empty text produces only the end token. Every row is packed: null ids sort first, and
    rows with duplicate ids are ordered by text. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    keyed_df = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        utf8_bytes(text_column).alias("text"),
    ).withColumn("place", coalesce("doc_id", lit(np.iinfo(np.int64).min)))
    row_bytes = F.length("text").cast("long") + _ROW_OVERHEAD
    running_window = (
        Window.partitionBy("shard")
        .orderBy("doc_id", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    pack_shards = partial(
        _pack_shards, tokenizer, packing, _sentence_end_mask(tokenizer)
    )
    return (
        keyed_df.select(
            "doc_id", "text", _shard_id(keyed_df, row_bytes, block_bytes).alias("shard")
        )
        .withColumn(
            "block",
            floor((F.sum(row_bytes).over(running_window) - row_bytes) / block_bytes),
        )
        .sortWithinPartitions("shard", "doc_id", "text")
        .mapInArrow(pack_shards, _PIECE_SCHEMA)
        .withColumnRenamed("doc_id", id_column)
    )


def assemble_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, piece ``offsets`` and padded ``ids``.

    Sequences whose length is a power of two can be batched directly and are not padded.
    """
    n_tokens = col("n_tokens")
    sorted_pieces = col("pieces")
    pad_length = when(bit_count(n_tokens) == 1, 0).otherwise(packing.length - n_tokens)
    tokens_hex = array_join(transform(sorted_pieces["ids"], lambda ids: F.hex(ids)), "")
    padding_hex = repeat(
        lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int")
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            n_tokens,
            sorted_pieces["offset"].alias("offsets"),
            unhex(concat(tokens_hex, padding_hex)).alias("ids"),
        )
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the minimum-cost split points from ``positions``, including the first and last.

    The token count is fixed, so total padding is ``length`` per sequence minus a constant. The best
    predecessor of a position is therefore the lowest-cost position at most ``length`` before it.
    This sliding-window minimum is the head of a monotonic queue ordered by both position and cost.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for i in range(1, len(positions)):
        position = positions[i]
        while queue[0][1] < position - length:
            queue.popleft()
        cost, _, predecessors[i] = queue[0]
        cost += length + penalties[i]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, i))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[i] for i in reversed(path)]


def _shard_id(df: DataFrame, row_bytes: Column, block_bytes: int) -> Column:
    """Return each row's shard id, range-partitioning by id into shards of similar byte size."""
    sizes_df = df.groupBy("place").agg(F.sum(row_bytes).alias("weight"))
    cumulative_bytes = col("up_to")
    shard_bytes = ceil(col("up_to_total") / (_MAX_SHARDS * block_bytes)) * block_bytes
    boundaries_df = (
        add_running_totals(sizes_df, [], ["place"], {"up_to": col("weight")})
        .filter(cumulative_bytes % shard_bytes < col("weight"))
        .select("place")
    )
    upper_bounds = np.sort(boundaries_df.toArrow()["place"].to_numpy())

    def find_shard(sort_keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(upper_bounds, sort_keys.to_numpy()))

    return arrow_udf(find_shard, "long")("place")


def _sentence_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    return np.array(
        [bool(_SENTENCE_END.search(token)) for token in tokenizer.tokens.to_pylist()]
    )


def _pack_shards(
    tokenizer: Tokenizer,
    packing: PackingConfig,
    ends_sentence: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    next_sequence_id = 0
    for table in rebatch_by_group(batches, ["shard", "block"]):
        shard, block = numbers(table, "shard", "block")
        block_offsets = run_offsets(shard, block)
        for block_start, block_end in zip(block_offsets[:-1], block_offsets[1:]):
            encoded = tokenizer.encode_array(
                table["text"][block_start:block_end].combine_chunks()
            )
            text_offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(
                encoded.values.to_numpy(), text_offsets[1:], packing.end_id
            )
            doc_offsets = text_offsets + np.arange(len(text_offsets))
            sentence_ends = (
                np.flatnonzero(ends_sentence.take(token_ids, mode="clip")) + 1
            )
            split_points = _choose_split_points(doc_offsets, sentence_ends, packing)

            next_sequence_id = max(
                next_sequence_id, shard[block_start] * _MAX_SEQUENCES_PER_SHARD
            )
            piece_offsets = np.union1d(doc_offsets, split_points)
            piece_starts = piece_offsets[:-1]
            doc_idx = np.searchsorted(doc_offsets, piece_starts, "right") - 1
            sequence_idx = np.searchsorted(split_points, piece_starts, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": table["doc_id"]
                    .take(block_start + doc_idx)
                    .combine_chunks(),
                    "start": piece_starts - doc_offsets[doc_idx],
                    "length": np.diff(piece_offsets),
                    "doc_tokens": np.diff(doc_offsets)[doc_idx],
                    "sequence_id": next_sequence_id + sequence_idx,
                    "offset": piece_starts - split_points[sequence_idx],
                    "ids": binary_array(token_ids.astype("<u4"), 4 * piece_offsets),
                }
            )
            next_sequence_id += len(split_points) - 1


def _choose_split_points(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, packing: PackingConfig
) -> np.ndarray:
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = packing.sentence_penalty
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    stride = min(packing.stride, packing.length)
    n_strides = (np.diff(boundaries) - 1) // stride
    penalties[
        np.repeat(boundaries[:-1], n_strides) + stride * concat_ranges(1, n_strides)
    ] = packing.truncation_penalty
    candidates = np.flatnonzero(penalties >= 0)
    return np.array(
        find_optimal_splits(
            candidates.tolist(), penalties[candidates].tolist(), packing.length
        )
    )
