"""Check that every job with a reference SQL statement matches its DuckDB result."""

import pytest

from accrue.catalog import discover_jobs
from accrue.statements import load_sql_statements
from tests.support import assert_same_rows, cluster_settings, run_jobs, run_sql

STATEMENTS = load_sql_statements()
JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if name in STATEMENTS
}


@pytest.fixture(scope="module")
def sample_results(spark, sample_dir):
    return run_jobs(spark, sample_dir, JOBS_WITH_SQL)


@pytest.fixture(scope="module")
def odd_results(spark, odd_dir):
    with cluster_settings(spark):
        return run_jobs(spark, odd_dir, JOBS_WITH_SQL)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(sample_results, sample_dir, name):
    assert_same_rows(
        sample_results[name].result(), run_sql(STATEMENTS[name], sample_dir)
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_data_with_many_partitions(odd_results, odd_dir, name):
    expected = run_sql(STATEMENTS[name], odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(odd_results[name].result(), expected)
