r"""Pre-tokenize text for byte-level BPE, which only merges within a pre-token.

Pre-tokens are the matches of this pattern, computed for a batch of texts with vectorized operations:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from accrue.llm.arrays import concat_ranges
from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# One sample per character class (letter, number, other, whitespace), indexed by class id.
_CHAR_CLASS_SAMPLES = "a1!\t"
_WHITESPACE_CLASS = _CHAR_CLASS_SAMPLES.index("\t")


def pretokenize_offsets(
    data: np.ndarray, text_offsets: np.ndarray, added_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the pre-token byte offsets of UTF-8 texts. Each added token is its own pre-token."""
    added_starts, added_ends = _find_added_tokens(data, text_offsets, added_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[np.concatenate([text_offsets, added_starts, added_ends])] = True
    char_classes = _classify_bytes(data)
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run if text follows. A space prefixes that text.
    last_whitespace = np.flatnonzero(
        (char_classes == _WHITESPACE_CLASS) & is_start[1:] & ~is_boundary[1:]
    )
    is_space = data[last_whitespace] == ord(" ")
    is_start[last_whitespace + 1] = ~is_space
    for _ in range(2):
        last_whitespace -= data[last_whitespace] >> 6 == 0b10
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    is_start[concat_ranges(added_starts + 1, added_ends - added_starts - 1)] = False
    return np.flatnonzero(is_start)


def _find_added_tokens(
    data: np.ndarray, text_offsets: np.ndarray, added_tokens: Collection[bytes]
) -> np.ndarray:
    longest_first = sorted(added_tokens, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)))
    text_ranges = (
        zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist())
        if added_tokens
        else ()
    )
    spans = [
        match.span()
        for start, end in text_ranges
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    ascii_table = _classify_code_points(np.arange(128)).tobytes().ljust(256)
    char_classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    char_classes[non_ascii] = _classify_code_points(distinct)[inverse][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return char_classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points using the tokenizers library, since Unicode tables vary by version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(char: str) -> int:
        return next(
            i
            for i, sample in enumerate(_CHAR_CLASS_SAMPLES)
            if len(pre_tokenize(sample + char)) == 1
        )

    return np.array(
        [classify(chr(code_point)) for code_point in code_points.tolist()], np.uint8
    )
