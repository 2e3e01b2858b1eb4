"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random hypervector of +1 and -1. Three consecutive letters are *bound* into
a trigram vector by rotating each according to its position and multiplying elementwise. A text's
profile *bundles* (sums) its trigram vectors, and a language's prototype bundles its text profiles.
Random vectors are nearly orthogonal, so the cosine similarity of two profiles approximates the
similarity of their trigram distributions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from accrue.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    splitmix64_mix,
    offsets_to_parent_indices,
    apply_text_kernel,
    run_offsets,
    struct_array,
    iter_text_chunks,
    utf8_bytes,
)
from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
_NGRAM_SIZE = 3
_NGRAM_BATCH_SIZE = 256
_TEXT_BATCH_SIZE = 128


@dataclass(frozen=True)
class LanguageProfiles:
    """The trained languages in alphabetical order, with one prototype vector each."""

    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        dimensions: int = 2048,
        max_languages: int = 2000,
    ) -> LanguageProfiles:
        """Fit one prototype per language. Integer sums make the result deterministic.

        Rows with a null language or no letters are ignored, and duplicate rows count each time.
        Raises ``ValueError`` if there are more than ``max_languages`` languages, which bounds the
        size of the prototypes collected to the driver and sent to tasks.
        """
        labelled = docs.select(
            col(language_column).cast("string").alias("language"),
            utf8_bytes(text_column).alias("text"),
        ).filter(col("language").isNotNull())
        sums = (
            labelled.mapInArrow(
                partial(_sum_language_vectors, dimensions),
                "language string, profile array<long>",
            )
            .select("language", posexplode("profile"))
            .groupBy("language", "pos")
            .agg(F.sum("col").alias("total"))
            .limit(max_languages * dimensions + 1)
            .toArrow()
            .sort_by([("language", "ascending"), ("pos", "ascending")])
        )
        if len(sums) > max_languages * dimensions:
            raise ValueError(f"{language_column} has more than {max_languages} values")
        prototypes = sums["total"].to_numpy().reshape(-1, dimensions)
        return cls(sums["language"].unique().to_pylist(), prototypes)

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the nearest ``language`` and its cosine ``score``, clipped to [0, 1].

        Null texts and texts without letters get ``und`` with score 0, as do all texts if no
        languages were trained. Ties are broken alphabetically.
        """
        schema = "language string, score double"
        return apply_text_kernel(
            self._identify, schema, text, chunk_rows=_TEXT_BATCH_SIZE
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        profiles = bundle(texts, np.arange(len(texts)), self.prototypes.shape[1])
        similarities = np.einsum(
            "td,ld->tl", _l2_normalize(profiles), _l2_normalize(self.prototypes)
        )
        # Add a fallback column that outscores the languages only for texts with no trigrams.
        undetermined_scores = np.where(profiles.any(axis=1), -np.inf, np.inf)
        best_indices = np.column_stack([similarities, undetermined_scores]).argmax(
            axis=1
        )
        return struct_array(
            language=pa.array([*self.languages, UNDETERMINED]).take(best_indices),
            score=np.minimum(similarities.max(axis=1, initial=0), 1),
        )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: list[str] | None = None,
    min_score: float = 0.1,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` (default: all trained languages).

    Rows that are undetermined or score below ``min_score`` are dropped; the rest are unchanged.
    Texts unrelated to a language score around ``dimensions ** -0.5``, or 0.02 by default.
    """
    allowed_languages = profiles.languages if languages is None else languages
    prediction = profiles.identify(text_column)
    language = prediction["language"]
    return docs.filter(
        language.isin(allowed_languages)
        & (language != UNDETERMINED)
        & (prediction["score"] >= min_score)
    )


def char_hypervectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each code point's pseudorandom hypervector as bits, with 0 for +1 and 1 for -1."""
    word_indices = np.arange(-(-dimensions // 64), dtype=np.uint64)
    hashes = splitmix64_mix(
        splitmix64_mix(code_points.astype(np.uint64))[:, None]
        + word_indices * GOLDEN_GAMMA
    )
    return np.unpackbits(hashes.view(np.uint8), axis=1, count=dimensions)


def bundle(texts: pa.Array, group_ids: np.ndarray, dimensions: int) -> np.ndarray:
    """Sum the texts' trigram vectors by zero-based group id."""
    alphabet, letter_ids, text_ids = _encode_letters(texts)
    n_groups = int(group_ids.max()) + 1
    shape = (len(alphabet),) * _NGRAM_SIZE
    n_ngrams = max(0, len(letter_ids) - _NGRAM_SIZE + 1)
    ngram_ids = letter_ids[:n_ngrams]
    for position in range(1, _NGRAM_SIZE):
        ngram_ids = (
            ngram_ids * len(alphabet) + letter_ids[position : position + n_ngrams]
        )
    keys = (ngram_ids * n_groups + group_ids[text_ids[:n_ngrams]])[
        text_ids[:n_ngrams] == text_ids[_NGRAM_SIZE - 1 :]
    ]
    keys = np.sort(
        keys.astype(np.min_scalar_type(-n_groups * len(alphabet) ** _NGRAM_SIZE))
    )
    key_offsets = run_offsets(keys)
    key_ngrams, key_groups = np.divmod(
        keys[key_offsets[:-1]].astype(np.int64), n_groups
    )
    counts = np.diff(key_offsets)
    ngram_offsets = run_offsets(key_ngrams)

    # Bind each distinct trigram once, then weight it by its counts with a matrix multiplication.
    bits = char_hypervectors(alphabet, dimensions)
    rotated = [
        np.packbits(np.roll(bits, shift, axis=1), axis=1)
        for shift in reversed(range(_NGRAM_SIZE))
    ]
    exact_dtype = np.float32 if len(keys) < 1 << 24 else np.float64
    negative_counts = np.zeros((n_groups, dimensions), exact_dtype)
    for start in range(0, len(ngram_offsets) - 1, _NGRAM_BATCH_SIZE):
        offsets = ngram_offsets[start : start + _NGRAM_BATCH_SIZE + 1]
        ngram_letters = np.unravel_index(key_ngrams[offsets[:-1]], shape)
        ngram_vectors = np.bitwise_xor.reduce(
            [table[letter] for table, letter in zip(rotated, ngram_letters)]
        )
        weights = np.zeros((n_groups, len(ngram_vectors)), exact_dtype)
        weights[
            key_groups[offsets[0] : offsets[-1]], offsets_to_parent_indices(offsets)
        ] = counts[offsets[0] : offsets[-1]]
        negative_counts += weights @ np.unpackbits(
            ngram_vectors, axis=1, count=dimensions
        ).astype(exact_dtype)
    totals = np.bincount(key_groups, counts, n_groups)
    return (totals[:, None] - 2 * negative_counts).astype(np.int64)


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet of code points, and each letter's alphabet index and text index.

    Texts are lowercased and padded with spaces, and each run of non-letters collapses to one space.
    """
    padded = [f" {text.decode()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    distinct_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(c.lower()[0] if c.isalpha() else " ")
        for c in map(chr, distinct_points.tolist())
    ]
    id_by_code_point = np.zeros(distinct_points[-1] + 1, np.int64)
    alphabet, id_by_code_point[distinct_points] = np.unique(
        normalized, return_inverse=True
    )
    letter_ids = id_by_code_point[code_points]
    offsets = sizes_to_offsets([len(text) for text in padded])
    keep_mask = letter_ids > 0
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return (
        alphabet,
        letter_ids[keep_indices],
        offsets_to_parent_indices(np.searchsorted(keep_indices, offsets)),
    )


def _sum_language_vectors(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], 1 << 20, 1000):
            languages = batch["language"][chunk].dictionary_encode()
            profiles = bundle(
                batch["text"][chunk], languages.indices.to_numpy(), dimensions
            )
            for language, profile in zip(languages.dictionary.to_pylist(), profiles):
                totals[language] += profile
    for language, total in totals.items():
        if total.any():
            yield pa.record_batch({"language": [language], "profile": [total]})


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
