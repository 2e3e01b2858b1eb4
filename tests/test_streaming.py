import pytest

from accrue.catalog import discover_jobs
from accrue.sources.schemas import METRIC_UPDATES, SHARE_UPDATES
from accrue.sources.warehouse import Warehouse
from accrue.statements import load_sql_statements
from accrue.streaming.alerts import stream_overdue_revenue
from accrue.streaming.estimates import stream_forest_scoring
from accrue.streaming.ingest import (
    LANDED_UPDATES_TABLE,
    QUARANTINE_TABLE,
    stream_update_ingest,
)
from tests.odd_data import make_recent_edge_case_tables
from tests.support import (
    assert_same_rows,
    metric,
    make_timestamp,
    run_sql,
    make_update,
    write_part,
    write_sources,
)

STREAMING_STATEMENTS = {
    name: sql
    for name, sql in load_sql_statements().items()
    if name.startswith("stream_")
}
FEEDS = (METRIC_UPDATES, SHARE_UPDATES)


def run_in_three_batches(spark, job, tmp_dir, warehouse, monkeypatch):
    """Run the job once per input batch, crashing the second run right after a table write."""
    tables = make_recent_edge_case_tables()
    source_dir = write_sources(
        tmp_dir, **tables | {f.name: tables[f.name][::3] for f in FEEDS}
    )
    job(spark, source_dir, output_dir=warehouse.root)

    for feed in FEEDS:
        write_part(tmp_dir, feed, tables[feed.name][1::3], part=1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        for method_name in ("replace_days", "append"):
            patch.setattr(
                Warehouse, method_name, crash_after(getattr(Warehouse, method_name))
            )
        job(spark, source_dir, output_dir=warehouse.root)

    for feed in FEEDS:
        write_part(tmp_dir, feed, tables[feed.name][2::3], part=2)
    return job(spark, source_dir, output_dir=warehouse.root)


def crash_after(write_fn):
    def write_then_raise(*args):
        write_fn(*args)
        raise RuntimeError("power cut")

    return write_then_raise


@pytest.mark.parametrize("name", STREAMING_STATEMENTS)
def test_result_is_independent_of_batching_arrival_order_and_crashes(
    spark, tmp_path, monkeypatch, name
):
    actual = run_in_three_batches(
        spark, discover_jobs()[name], tmp_path, Warehouse(spark), monkeypatch
    )
    assert_same_rows(actual, run_sql(STREAMING_STATEMENTS[name], str(tmp_path)))


def test_streaming_predictions_correlate_with_forecast_times_views(result):
    scored = result("stream_forest_scoring")
    revenue_proxy = scored.forecast_tvv * scored.topsnap_views
    assert scored.update_id.is_unique and (scored.forecast_tvv >= 0).all()
    assert scored.predicted_revenue_cad.rank().corr(revenue_proxy.rank()) > 0.9
    joined = scored.merge(result("tvv_forecast"))
    assert len(joined) > 0 and (joined.forecast_tvv == joined.forecast_value).all()


def test_updates_are_ingested_unchanged(spark, odd_dir):
    warehouse = Warehouse(spark)
    stream_update_ingest(spark, odd_dir, warehouse.root)
    landed_df, quarantined_df = (
        warehouse.read(name).select(*METRIC_UPDATES.columns)
        for name in (LANDED_UPDATES_TABLE, QUARANTINE_TABLE)
    )
    expected = run_sql("SELECT DISTINCT * FROM metric_updates", odd_dir)
    assert_same_rows(landed_df.union(quarantined_df), expected)
    assert all(
        "/received_date=" in path for path in warehouse.folders(LANDED_UPDATES_TABLE)
    )


def test_overdue_alert_is_opened_closed_and_retracted(spark, tmp_path):
    batches = [
        (
            make_update(1, metric("a", 0, revenue=0.0), make_timestamp(3, hours=23.9)),
            [],
        ),
        (
            make_update(2, metric("b", 4, revenue=0.0), make_timestamp(4, hours=0)),
            [("open", None, None)],
        ),
        (
            make_update(3, metric("a", 0), make_timestamp(4, hours=1)),
            [("closed", 3, 4)],
        ),
        (
            make_update(
                4, metric("a", 0), make_timestamp(3), received=make_timestamp(9)
            ),
            [],
        ),
    ]
    output_dir = Warehouse(spark).root
    for part, (update, expected) in enumerate(batches):
        write_part(tmp_path, METRIC_UPDATES, [update], part)
        alerts_df = stream_overdue_revenue(spark, str(tmp_path), output_dir=output_dir)
        assert [alert[2:] for alert in alerts_df.collect()] == expected
