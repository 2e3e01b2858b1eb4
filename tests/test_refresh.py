import itertools

import pytest
from accrue.plans.updates import refresh
from accrue.sources.schemas import METRIC_UPDATES
from accrue.sources.warehouse import Warehouse
from accrue.statements import load_sql_statements
from tests.odd_data import make_recent_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    day,
    metric,
    make_timestamp,
    count_rows_read,
    run_sql,
    stop_before_call,
    table,
    make_update,
    write_part,
    write_sources,
)


def test_interrupted_merge_resumes_from_next_batch(spark, tmp_path, monkeypatch):
    tables = make_recent_edge_case_tables()
    source_dir = write_sources(tmp_path, **tables)
    warehouse = Warehouse(spark)
    with stop_before_call(monkeypatch, refresh, "update_versions", 3), pytest.raises(
        SimulatedCrash
    ):
        refresh.metric_updates_merge(spark, source_dir, warehouse.root, batches=4)
    merged_df = refresh.metric_updates_merge(
        spark, source_dir, warehouse.root, batches=4
    )
    assert_same_rows(
        merged_df, run_sql(load_sql_statements()["metric_updates_merge"], source_dir)
    )
    assert warehouse.version("daily_metrics") == 1 + 4

    null_key_ids = {
        row["update_id"]
        for row in tables["metric_updates"]
        if row["date"] is None or row["publisher_name"] is None
    }
    quarantined = table(warehouse.read(refresh.UNKEYED_UPDATES_TABLE), "update_id")
    assert quarantined.update_id.tolist() == sorted(null_key_ids)
    assert {"missing date", "missing publisher_name"} <= set(quarantined.reason)


def test_merge_profiles_each_input_in_one_scan(spark, tmp_path):
    extract = [metric(f"p{n}", -2) for n in range(30)]
    updates = [make_update(n, metric("a", -1), make_timestamp(n)) for n in range(7)]
    source_dir = write_sources(tmp_path, daily_metrics=extract, metric_updates=updates)
    rows_read = count_rows_read(
        spark, lambda: refresh.metric_updates_merge(spark, source_dir, batches=2)
    )
    # Other scans: the extract for the initial load, and the updates per batch and for null-key rows.
    assert (
        len(extract) + len(updates) <= rows_read <= 2 * len(extract) + 4 * len(updates)
    )


@pytest.mark.parametrize("extract", [[], [metric("a", -1, None)] * 2])
@pytest.mark.parametrize(
    "keys", [[], [(None, -1), ("a", None)], [("a", -1), (None, None)]]
)
def test_merge_handles_empty_duplicate_and_null_key_input(
    spark, tmp_path, extract, keys
):
    updates = [
        make_update(n, metric(*key), make_timestamp(0)) for n, key in enumerate(keys)
    ]
    source_dir = write_sources(
        tmp_path, daily_metrics=extract, metric_updates=updates * 2
    )
    warehouse = Warehouse(spark)
    merged_df = refresh.metric_updates_merge(spark, source_dir, warehouse.root)
    assert_same_rows(
        merged_df, run_sql(load_sql_statements()["metric_updates_merge"], source_dir)
    )
    assert warehouse.read(refresh.UNKEYED_UPDATES_TABLE).count() == sum(
        None in key for key in keys
    )


def test_merge_ignores_late_arriving_stale_update(spark, tmp_path):
    newer = make_update(1, metric("a", -1, revenue=None), make_timestamp(2))
    source_dir = write_sources(
        tmp_path, daily_metrics=[metric("a", -1)], metric_updates=[newer]
    )
    output_dir = Warehouse(spark).root
    before = refresh.metric_updates_merge(spark, source_dir, output_dir).collect()
    older = make_update(
        2, metric("a", -1, revenue=5.0), make_timestamp(1), received=make_timestamp(9)
    )
    write_part(tmp_path, METRIC_UPDATES, [older], part=1)
    assert (
        refresh.metric_updates_merge(spark, source_dir, output_dir).collect() == before
    )
    assert [(row.revenue_cad, row.change) for row in before] == [(None, "updated")]


def test_refresh_overwrites_only_updated_date_partitions(spark, tmp_path):
    zero_views_update = make_update(1, metric("a", -5, views=0), make_timestamp(0))
    metrics = [metric("a", offset) for offset in (-6, -5, -4)]
    source_dir = write_sources(
        tmp_path, daily_metrics=metrics, metric_updates=[zero_views_update]
    )
    warehouse = Warehouse(spark)
    first_df = refresh.enriched_actuals_refresh(spark, source_dir, warehouse.root)
    assert table(first_df, "date").date.tolist() == [day(-6), day(-4)]
    assert_same_rows(
        refresh.enriched_actuals_refresh(spark, source_dir, warehouse.root), first_df
    )

    unchanged_path, _ = warehouse.folders(refresh.DAILY_PROCEEDS_TABLE)
    write_part(
        tmp_path,
        METRIC_UPDATES,
        [make_update(2, metric("a", -4, 30.0), make_timestamp(3))],
        part=1,
    )
    second_df = refresh.enriched_actuals_refresh(
        spark, source_dir, warehouse.root, make_timestamp(2)
    )
    assert table(second_df, "date").post_snap_revenue_cad.tolist() == [10, 15]
    assert "/write=1-" in unchanged_path and unchanged_path in warehouse.folders(
        refresh.DAILY_PROCEEDS_TABLE
    )


def expected_rows_as_of(cutoff, extract, updates, key_column):
    received = [row for row in updates if row["received_at"] < cutoff]
    sorted_updates = sorted(
        received, key=lambda row: (row["reported_at"], row["update_id"])
    )
    latest = {
        (row[key_column], row["date"]): row
        for row in itertools.chain(extract, sorted_updates)
    }
    return [row for key, row in latest.items() if None not in key]
