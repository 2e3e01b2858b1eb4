"""Validate jobs on the sample tables against brute-force references, SQL and held-out labels."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from accrue.llm import jobs
from accrue.llm.statements import NEAREST_EMBEDDINGS_SQL
from tests.llm import test_near_duplicates, test_quality, test_repeats
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def source(sample_dir):
    def read_table(table_name):
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return table.sort_by(table.column_names[0]).to_pandas()

    return read_table


@pytest.fixture(scope="module")
def outcome(spark, sample_dir):
    def run_job(job):
        table = job(spark, sample_dir).toArrow()
        return table.sort_by(table.column_names[0]).to_pandas()

    return run_job


def sha256_hex(data):
    return sha256(data).hexdigest()


def test_page_texts_match_article_content(source, outcome):
    def extract_article(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        return "\n".join(filter(None, texts))

    actual = outcome(jobs.page_texts)
    assert actual.text.tolist() == list(map(extract_article, source("pages").html))
    assert (actual.n_chars == actual.text.str.len()).all()


def test_packed_piece_checksums_match_token_ids(source, outcome, library_ids):
    ids = [
        np.array([*library_ids(text), 0], "<u4") for text in source("documents").text
    ]
    pieces = outcome(jobs.packed_pieces)
    checksums = [
        zlib.crc32(ids[p.doc_id][p.start :][: p.length]) for p in pieces.itertuples()
    ]
    assert pieces.ids_crc32.tolist() == checksums
    assert (
        pieces.length.sum()
        == sum(map(len, ids))
        > 0.98 * 1024 * pieces.sequence_id.nunique()
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(source, outcome):
    scores = outcome(jobs.toxicity_scores).merge(source("labels"))
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores.doc_id
    ]
    positive_rate = scores[scores.held_out].groupby("toxic").predicted.mean()
    assert positive_rate[0] < 0.02 and positive_rate[1] > 0.6


def test_url_rules_take_precedence_over_terms(outcome):
    verdicts = outcome(jobs.url_verdicts)
    rule_matches = verdicts.dropna(subset="rule")
    assert (
        rule_matches.verdict
        == rule_matches.rule.map({r.host + r.path: r[0] for r in jobs.URL_RULES})
    ).all()
    assert set(verdicts[verdicts.rule.isna() & (verdicts.terms == "")].verdict) == {
        "allow"
    }


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(NEAREST_EMBEDDINGS_SQL))
    assert_same_rows(jobs.nearest_embeddings(spark, sample_dir), expected)


def test_token_digests_match_reference_tokenizer(source, outcome, library_ids):
    actual = outcome(jobs.token_digests)
    texts = source("documents").text
    serialized_ids = [",".join(map(str, library_ids(text))) for text in texts]
    assert actual.ids_sha256.tolist() == [
        sha256_hex(ids.encode()) for ids in serialized_ids
    ]
    assert actual.decoded_sha256.tolist() == [
        sha256_hex(text.encode()) for text in texts
    ]


def test_quality_verdicts_match_brute_force_metrics_and_labels(source, outcome):
    actual = outcome(jobs.quality_verdicts)
    expected = list(map(test_quality.brute_force, source("documents").text))
    assert actual[test_quality.BASE_METRIC_COLUMNS].to_numpy().tolist() == expected
    fails_base_rules = (actual.n_words < 50) | (
        2 * actual.n_repeat_words > actual.n_words
    )
    assert (actual.base_failed == fails_base_rules).all() and not actual.kept[
        fails_base_rules
    ].any()
    pass_rate = (
        actual[~fails_base_rules].merge(source("labels")).groupby("quality").kept.mean()
    )
    assert pass_rate[0] < 0.1 and pass_rate[1] > 0.97


def test_repeated_passages_match_brute_force(source, outcome):
    texts, expected = source("documents").text, []
    for doc_id, (text, spans) in enumerate(
        zip(texts, test_repeats.brute_force_repeats(texts, 400))
    ):
        remaining = bytearray(data := text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        expected.append(
            [
                doc_id,
                len(data),
                len(data) - len(remaining),
                len(spans),
                sha256_hex(remaining),
            ]
        )
    assert outcome(jobs.repeated_passages).to_numpy().tolist() == expected


def test_language_accuracy_on_held_out_set(source, outcome):
    predictions = outcome(jobs.language_predictions).merge(source("documents"))
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


def test_near_duplicate_clusters_match_brute_force(source, outcome):
    expected = test_near_duplicates.brute_force_clusters(source("documents").text, 2)
    assert list(outcome(jobs.near_duplicates).itertuples(index=False)) == expected
