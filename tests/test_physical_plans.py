"""Check the jobs' physical plans for the optimizations they rely on at scale."""

import re

import pytest

from accrue.catalog import discover_jobs
from tests.support import metric

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_job(name: str) -> str:
        discover_jobs()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("tvv_series_preparation")
    assert (
        "GreaterThanOrEqual(date,2024-07-15), LessThanOrEqual(date,2024-11-11)" in plan
    )
    assert "GreaterThan(topsnap_views,0), GreaterThan(revenue_cad,0.0)" in plan
    assert (
        "<date:date,publisher_name:string,topsnap_views:bigint,revenue_cad:double>"
        in plan
    )


def test_deduplication_does_not_read_unused_columns(plan_of):
    assert "demo_age" not in plan_of("unpaid_revenue_runs")
