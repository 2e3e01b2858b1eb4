"""Vectorized helpers for processing texts inside a task as flat arrays of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    substring,
)

from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# BYTE_MASKS[n] selects the n least significant bytes of an integer.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8, treating null as empty and replacing malformed bytes with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit(""))).cast("binary")


def cut(data: Column, start: Column, end: Column) -> Column:
    """Return the bytes in the zero-based range ``[start, end)``."""
    return substring(data, start + 1, end - start)


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    chunk_bytes: int = 1 << 19,
    chunk_rows: int = 10_000,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF.

    The kernel receives chunks of whole texts as bytes and returns one value per text.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_chunks(texts, chunk_bytes, chunk_rows):
                yield kernel(texts[row_slice])

    return arrow_udf(process_batches, result_type)(utf8_bytes(text))


def iter_text_chunks(
    texts: pa.Array, max_bytes: int, max_rows: int = 10_000
) -> Iterator[slice]:
    """Yield slices of consecutive rows within both limits. An oversized text gets its own slice."""
    return iter_bounded_slices(flatten_bytes(texts)[1], max_bytes, max_rows)


def iter_bounded_slices(
    offsets: np.ndarray, max_size: int, max_rows: int = 1 << 31
) -> Iterator[slice]:
    """Yield slices of consecutive segments, delimited by ``offsets``, totalling up to ``max_size``.

    An oversized segment gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    _, offsets_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def numbers(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by numeric ``keys`` so that no group spans two output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(*numbers(batch, *keys))[-2]
        if (
            last_group_start
            or pending
            and any(pending[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the offsets that delimit each text's hashes.

    Bytes are mapped through ``translation_table`` first, then split into words on spaces.
    """
    data, offsets = flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    windows = sliding_uint64(data)
    hashes = splitmix64_mix(
        windows[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_word_idx = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, num_extra_blocks)
    block_offset = 8 * concat_ranges(1, num_extra_blocks)
    blocks = (
        windows[starts[word_idx] + block_offset]
        & BYTE_MASKS[np.minimum(lengths[word_idx] - block_offset, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        splitmix64_mix(
            splitmix64_mix(blocks) + block_offset.view(np.uint64) * GOLDEN_GAMMA
        ),
    )
    return splitmix64_mix(hashes), np.searchsorted(starts, offsets)


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values and new offsets. Sorts ``values`` in place."""
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_idx = np.flatnonzero(is_first[:-1])
    return values[distinct_idx], np.searchsorted(distinct_idx, offsets)
