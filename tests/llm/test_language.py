import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from accrue.llm.language import (
    LanguageProfiles,
    bundle,
    filter_by_language,
    char_hypervectors,
)
from tests.llm.texts import SYLLABLES, collect_by_id, documents, prose


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (prose(n, 80, language), language) for n in range(40) for language in SYLLABLES
    ]
    edge_cases = [(None, "xx"), ("123", "yy"), (prose(1, 80), None), rows[0]]
    return spark.createDataFrame(rows + edge_cases, "text string, lang string")


@pytest.fixture(scope="module")
def profiles(labelled):
    return LanguageProfiles.fit(labelled)


def identify(spark, profiles, texts):
    return collect_by_id(
        documents(spark, texts).withColumn("found", profiles.identify("text")), "found"
    )


def test_bundle_sums_trigram_products_of_rotated_hypervectors():
    texts = ["Ab, cd!", "", "É", "42", "文字 x", prose(1, 400, "de")]
    expected = np.zeros((len(texts), 100), int)
    for profile, text in zip(expected, texts):
        normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        vectors = 1 - 2 * char_hypervectors(
            np.array(list(map(ord, normalized))), 100
        ).astype(int)
        for first, second, third in zip(vectors, vectors[1:], vectors[2:]):
            profile += np.roll(first, 2) * np.roll(second, 1) * third
    encoded = pa.array([text.encode() for text in texts])
    np.testing.assert_array_equal(bundle(encoded, np.arange(len(texts)), 100), expected)


def test_identifies_language_of_unseen_texts(spark, profiles):
    languages = list(SYLLABLES) * 100
    predictions = identify(
        spark,
        profiles,
        [prose(-n, 6, language) for n, language in enumerate(languages, 1)],
    )
    assert profiles.languages == ["de", "en", "fr"]
    assert [row.language for row in predictions] == languages
    assert all(0.1 < row.score <= 1 for row in predictions)


def test_long_text_is_not_truncated(spark, profiles):
    (prediction,) = identify(
        spark, profiles, [f"{prose(1, 40_000)} {prose(2, 90_000, 'fr')}"]
    )
    assert prediction.language == "fr"


def test_texts_without_letters_are_undetermined(spark, profiles):
    assert set(identify(spark, profiles, [None, "", " 12 ?! 😀"])) == {("und", 0)}


def test_profiles_are_independent_of_partitioning(labelled, profiles):
    repartitioned_profiles = LanguageProfiles.fit(
        labelled.repartition(5).withColumn("language", lit("x"))
    )
    np.testing.assert_array_equal(
        repartitioned_profiles.prototypes, profiles.prototypes
    )


def test_handles_ties_and_empty_input_and_enforces_max_languages(spark, labelled):
    tied_df = spark.createDataFrame([("same", "b"), ("same", "a")], labelled.schema)
    assert identify(spark, LanguageProfiles.fit(tied_df), ["same"]) == [
        ("a", pytest.approx(1))
    ]
    empty_profiles = LanguageProfiles.fit(labelled.limit(0))
    assert (
        identify(spark, empty_profiles, ["text"]) == [("und", 0)]
        and identify(spark, empty_profiles, []) == []
    )
    with pytest.raises(ValueError, match="more than 2"):
        LanguageProfiles.fit(labelled, max_languages=2)


def test_filter_keeps_known_or_requested_languages(spark, profiles):
    docs = documents(
        spark, [prose(0, 30), prose(1, 30, "fr"), None, "совсем другой язык"]
    )
    assert collect_by_id(filter_by_language(docs, profiles), "doc_id") == [0, 1]
    assert collect_by_id(filter_by_language(docs, profiles, ["fr"]), "doc_id") == [1]
