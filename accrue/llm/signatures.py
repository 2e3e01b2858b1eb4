"""Word shingling, b-bit MinHash signatures, and index keys for near-duplicate detection."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from accrue.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    sizes_to_offsets,
    distinct_per_segment,
    flatten_bytes,
    splitmix64_mix,
    concat_ranges,
    struct_array,
    hash_words,
)
from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SKETCH_SCHEMA = "n_shingles long, set_high long, set_low long, signature binary"

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)
_CHUNK_BITS = 48


@dataclass(frozen=True)
class MinHashIndex:
    """Similarity threshold and multi-index hashing scheme for finding near-duplicate texts.

    Texts are near-duplicates if the Jaccard similarity of their shingle sets is at least
    ``percent``. A signature has ``chunks`` times ``chunk_size`` MinHash values of ``bits`` bits,
    and signatures are compared by Hamming distance over those values. By the pigeonhole principle,
    signatures within ``max_distance`` have a chunk with at most ``chunk_errors`` mismatches. Each
    chunk is indexed once for every way to mask that many values, so all such pairs share a key
    (Norouzi, Punjani and Fleet, 2012).
    """

    shingle_words: int = 5
    percent: int = 80
    bits: int = 8
    chunks: int = 32
    chunk_size: int = 6
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 1 to 100")
        if not 1 <= self.bits <= 8 or self.bits * self.chunk_size > _CHUNK_BITS:
            raise ValueError(
                f"a value has 1 to 8 bits, and a chunk {_CHUNK_BITS} at most"
            )
        if (
            self.chunk_errors >= self.chunk_size
            or self.chunks * len(self._masks) >= 1 << 15
        ):
            raise ValueError("too many chunk errors")
        if self.miss_probability > 1e-3:
            raise ValueError(
                "too many alike texts would be missed; use more or smaller chunks"
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def miss_probability(self) -> float:
        """The probability that a pair at the similarity threshold exceeds ``max_distance``."""
        p_mismatch = (1 - self.percent / 100) * (1 - 0.5**self.bits)
        return sum(
            math.comb(self.length, n)
            * p_mismatch**n
            * (1 - p_mismatch) ** (self.length - n)
            for n in range(self.max_distance + 1, self.length + 1)
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and per-text offsets.

        Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
        ``shingle_words`` words yields one shingle, and a text with no words yields none.
        """
        word_hashes, offsets = hash_words(texts, _NORMALIZATION_TABLE)
        n_words = np.diff(offsets)
        sizes = np.maximum(n_words - self.shingle_words + 1, np.minimum(n_words, 1))
        starts = concat_ranges(offsets[:-1], sizes)
        hashes = word_hashes[starts]
        for step in range(1, self.shingle_words):
            has_word = np.repeat(n_words > step, sizes)
            hashes = splitmix64_mix(
                hashes * GOLDEN_GAMMA
                + word_hashes.take(starts + step, mode="clip") * has_word
            )
        return distinct_per_segment(hashes, sizes_to_offsets(sizes))

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit shingle set hash and MinHash signature."""
        shingles, offsets = self.shingles(texts)
        sizes = np.diff(offsets)
        non_empty = np.flatnonzero(sizes)
        starts = offsets[non_empty]
        odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
        multipliers = splitmix64_mix(
            np.arange(1, self.length + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).astype(np.uint32)
        min_hashes = np.zeros((self.length, len(texts)), np.uint64)
        permuted = np.empty_like(odd_hashes)
        for row, multiplier in zip(min_hashes, multipliers | np.uint32(1)):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(odd_hashes, multiplier, out=permuted), starts
            )
        values = (
            (splitmix64_mix(min_hashes.T) >> np.uint64(64 - self.bits))
            .astype(np.uint8)
            .ravel()
        )

        def hash_sets(hashes: np.ndarray) -> np.ndarray:
            return np.diff(sizes_to_offsets(hashes.view(np.int64))[offsets])

        return struct_array(
            n_shingles=sizes,
            set_high=hash_sets(shingles),
            set_low=hash_sets(splitmix64_mix(shingles)),
            signature=binary_array(values, np.arange(len(texts) + 1) * self.length),
        )

    def values(self, signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert binary signatures to a matrix with one row per signature."""
        if isinstance(signatures, pa.ChunkedArray):
            signatures = signatures.combine_chunks()
        return flatten_bytes(signatures)[0].reshape(-1, self.length)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of index keys per signature, with one key per chunk and error mask."""
        shifts = self.bits * np.arange(self.chunk_size)
        packed = (signatures.reshape(-1, self.chunks, self.chunk_size) << shifts).sum(
            axis=2
        )
        slots = np.arange(self.chunks * len(self._masks))
        return (packed[:, :, None] & self._masks).reshape(
            -1, len(slots)
        ) | slots << _CHUNK_BITS

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.count_nonzero(left != right, axis=1) <= self.max_distance

    def first_shared_key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first key shared by each pair of close signatures, so it is reported once."""
        keys = self.keys(left)
        return keys[np.arange(len(keys)), (keys == self.keys(right)).argmax(axis=1)]

    @property
    def _masks(self) -> np.ndarray:
        error_positions = combinations(range(self.chunk_size), self.chunk_errors)
        value_mask = (1 << self.bits) - 1
        return np.array(
            [
                ~sum(value_mask << self.bits * i for i in positions)
                for positions in error_positions
            ]
        )
