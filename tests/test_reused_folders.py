"""Check that jobs give the same results in a reused output directory as in a fresh one."""

import pytest

from accrue.catalog import discover_jobs
from accrue.periods import DEFAULT_CALENDAR
from accrue.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    metric,
    make_timestamp,
    make_update,
    write_sources,
)

METRICS = [metric(name, offset) for name in "ab" for offset in range(-12, 0)]
UPDATES = [
    make_update(1, metric("a", -3, 30.0), make_timestamp(0)),
    make_update(2, metric("a", -3, 900.0), make_timestamp(10)),
    make_update(3, metric("b", -2, None), make_timestamp(0)),
]


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark)


@pytest.fixture
def run(spark, warehouse, tmp_path_factory):
    def run_job(name, metrics=METRICS, **job_kwargs):
        tmp_dir = tmp_path_factory.mktemp("sources")
        source_dir = write_sources(
            tmp_dir, daily_metrics=metrics, metric_updates=UPDATES
        )
        return discover_jobs()[name](
            spark, source_dir, **{"output_dir": warehouse.root} | job_kwargs
        )

    return run_job


def test_report_excludes_future_updates_merged_by_earlier_jobs(run):
    def get_actual_revenue(report_df):
        row = report_df.filter(f"publisher_name = 'a' AND date = '{day(-3)}'").first()
        return row.actual_ps_revenue_cad

    run("metric_updates_merge")
    assert (
        get_actual_revenue(
            run("revenue_report_refresh", calendar=DEFAULT_CALENDAR.later(10))
        )
        == 450
    )
    assert get_actual_revenue(run("revenue_report_refresh")) == 15


@pytest.mark.parametrize("name", ["metric_updates_merge", "enriched_actuals_refresh"])
def test_rerun_loads_changed_extract(run, name):
    assert run(name).count() == 24
    new_extract = [metric("c", -20), metric("a", -12, 7.0), *METRICS[2:]]
    assert_same_rows(run(name, new_extract), run(name, new_extract, output_dir=None))
