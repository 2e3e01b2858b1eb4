import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from accrue.llm.quality import Threshold, assess_quality
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, words

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def brute_force(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    covered = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return [
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    ]


def make_sentences(count):
    return [" ".join(["The", *words(n, 9)]) for n in range(count)]


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        "a ",
        "b ",
        "ab",
        "A",
        " ",
        "\n",
        "\r\n",
        "\v",
        " ",
        "😀",
        "#",
        "&&",
        "<|>",
        "^",
    ]
    texts = ["".join(rng.choices(parts, k=size)) for size in [*range(200), 300_000]]
    texts += [*EDGE_CASE_TEXTS, "a a a", "a a a a", "a bc d ab c d"]
    actual = collect_by_id(assess_quality(documents(spark, texts)), "quality")
    assert [[row[name] for name in BASE_METRIC_COLUMNS] for row in actual] == [
        brute_force(t or "") for t in texts
    ]


def test_each_threshold_flags_only_its_violation(spark):
    lines = make_sentences(10)
    clean_text = "\n".join(lines)
    violations = {
        "too_short": " ".join(clean_text.split()[:49]),
        "repeated_phrases": f"{clean_text} {clean_text}".replace("\n", " "),
        "word_length": f"{clean_text} {'x' * 2000}",
        "symbols": f"{clean_text} {'#' * 11}",
        "stop_words": clean_text.replace("The", "Thy"),
        "capitals": clean_text.upper(),
        "repeated_lines": "\nmenu\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "…\n".join(lines),
    }
    boundary_texts = [
        " ".join(clean_text.split()[:50]),
        " ".join(make_sentences(6) + make_sentences(2)),
    ]
    docs_df = documents(spark, [*violations.values(), clean_text, *boundary_texts])
    actual = collect_by_id(assess_quality(docs_df), "quality")
    expected = [([name], False) for name in violations] + [([], True)] * 3
    assert [(row.failed, row.kept) for row in actual] == expected


def test_plan_is_a_projection_without_python_udfs(spark, tmp_path, capsys):
    documents(spark, ["text"]).write.parquet(str(tmp_path / "docs"))
    assess_quality(spark.read.parquet(str(tmp_path / "docs"))).explain("formatted")
    plan = capsys.readouterr().out
    assert set(re.findall(r"^\(\d+\) (\w+)", plan, re.M)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }
    assert plan.count("sort_array") == plan.count("regexp_extract_all") == 1


def test_handles_custom_thresholds_duplicate_rows_and_column_name_collisions(spark):
    docs_df = documents(spark, ["a b", "a b", None], [1, 1, None]).withColumns(
        {name: lit("x") for name in ("row", "words", "n_words", "quality")}
    )
    assessed_df = assess_quality(docs_df, [Threshold("wordy", "n_words", most=1)])
    assert assessed_df.columns == docs_df.columns
    assert collect_by_id(assessed_df, "quality.kept") == [True, False, False]
    assert collect_by_id(assessed_df, "n_words") == ["x"] * 3
    assert assess_quality(docs_df.limit(0), []).collect() == []
    with pytest.raises(ValueError, match="n_cats"):
        assess_quality(docs_df, [Threshold("cats", "n_cats")])
