"""Judge texts by a table of thresholds on length, symbol, stop-word and line ratios.

The table is compiled into built-in expressions over each row, so the whole filter is a projection
of the scan: it needs no shuffle and no Python. The rules follow Rae et al. (2021).
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    zip_with,
)


class Threshold(NamedTuple):
    """A count, or its ratio to the count ``per``, must lie from ``least`` to ``most``.

    A ratio with a denominator of zero passes.
    """

    name: str
    count: str
    per: str | None = None
    least: float = float("-inf")
    most: float = float("inf")


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", least=50),
    Threshold("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", per="n_words", least=3, most=12),
    Threshold("symbols", "n_symbols", per="n_words", most=0.1),
    Threshold("stop_words", "n_stop_words", per="n_words", least=0.04),
    Threshold("capitals", "n_capitals", per="word_chars", most=0.4),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", most=0.3),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a and are as be by for from have in is it of on that the this to was with".split()
    + "au avec dans de des du en est et la le les par pour que qui sur un une".split()
    + "auf das dem den der die ein eine für im ist mit nicht sich und von zu".split()
    + "al con del el es las los no para por se su una y".split()
)

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_NGRAM_SIZE = 3


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = tuple(STOP_WORDS),
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with a struct ``quality``: the ``COUNTS``, the ``failed`` thresholds and ``kept``.

    Words lie between ASCII white space, and lines without a word are not counted. ``n_dup_lines``
    equal an earlier line, and ``n_repeat_words`` lie in a phrase of three words that occurs twice
    or more. A null text has no words, and a value that equals a limit passes. Each row is judged
    alone, a column named ``quality`` is replaced, and no rows give no rows.
    """
    if unknown := {name for t in thresholds for name in (t.count, t.per)} - {
        *COUNT_FIELDS,
        None,
    }:
        raise ValueError(f"there is no count named {', '.join(sorted(unknown))}")
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_characters(characters: str) -> Column:
        return length(regexp_replace(text, f"[^{characters}]+", ""))

    def count_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    spellings = {
        form for word in stop_words for form in (word, word.capitalize(), word.upper())
    }
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_characters("#*$%&|<>"),
        "n_capitals": count_characters(r"\p{Lu}"),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(sorted(spellings)))
        ),
        "n_repeat_words": _count_repeated_ngram_words(col("phrases")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_lines(r"^\s*[-*•]"),
        "n_ellipsis_lines": count_lines(r"(\.\.\.|…)\s*$"),
    }
    failed = array_compact(
        array(*map(_name_if_failed, thresholds)).cast("array<string>")
    )
    quality = struct(
        *COUNT_FIELDS, failed.alias("failed"), (size(failed) == 0).alias("kept")
    )
    # Each step names an array that several expressions read, so that it is made once per row.
    return (
        docs.select(
            struct("*").alias("row"),
            coalesce(col(text_column).cast("string"), lit("")).alias("text"),
        )
        .withColumn("words", regexp_extract_all(text, lit(f"{_WORD_CHARACTER}+"), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda x: x.rlike(_WORD_CHARACTER))
        )
        .withColumn("phrases", _sorted_ngrams(words))
        .select(
            "row", *[counts[name].cast("long").alias(name) for name in COUNT_FIELDS]
        )
        .select(col("row").withField("quality", quality).alias("row"))
        .select("row.*")
    )


def _name_if_failed(threshold: Threshold) -> Column:
    value = try_divide(threshold.count, threshold.per or lit(1))
    return when(~value.between(threshold.least, threshold.most), threshold.name)


def _sorted_ngrams(words: Column) -> Column:
    """Each phrase's words and ``start``, sorted so that equal phrases are neighbours."""
    count = greatest(size(words) - _NGRAM_SIZE + 1, lit(0))
    shifted = [
        F.slice(words, n + 1, count).alias(f"word_{n}") for n in range(_NGRAM_SIZE)
    ]
    starts = F.slice(sequence(lit(0), count), 1, count).alias("start")
    return sort_array(arrays_zip(*shifted, starts))


def _count_repeated_ngram_words(phrases: Column) -> Column:
    def covered(one: Column, following: Column) -> Column:
        places = [
            each["start"] + n for each in (one, following) for n in range(_NGRAM_SIZE)
        ]
        are_equal = lit(True)
        for n in reversed(range(_NGRAM_SIZE)):
            are_equal &= one[f"word_{n}"] == following[f"word_{n}"]
        return when(are_equal, array(*places))

    neighbours = zip_with(phrases, F.slice(phrases, 2, size(phrases)), covered)
    return size(array_distinct(flatten(array_compact(neighbours))))
