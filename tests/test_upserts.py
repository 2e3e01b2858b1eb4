import random
from pathlib import Path

import pyarrow.parquet as pq

from accrue.operators import upserts
from accrue.operators.upserts import MAX_PARTS_PER_PARTITION, prepare_source_table
from accrue.operators.versions import apply_updates, update_versions
from accrue.sources.schemas import METRIC_UPDATES, PUBLISHER_DAY_KEY
from accrue.sources.tables import read_metrics, read_table
from accrue.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    metric,
    make_timestamp,
    make_update,
    write_sources,
)


def test_incremental_upserts_match_full_merge_with_low_write_amplification(
    spark, tmp_path
):
    rng = random.Random(0)
    num_batches = 24
    batch_size = 5
    base_rows = [
        metric(f"p{n}", offset, rng.random())
        for n in range(10_000)
        for offset in (-2, -1)
    ]
    names = [f"p{rng.randrange(9980, 10_020)}" for _ in range(num_batches * batch_size)]
    changes = [metric(name, -1 - n % 2, n) for n, name in enumerate(names)]
    update_rows = [
        make_update(n, row, make_timestamp(rng.randrange(9)))
        for n, row in enumerate(changes)
    ]
    source_dir = write_sources(
        tmp_path / "in", daily_metrics=base_rows * 2, metric_updates=update_rows
    )
    metrics_df = read_metrics(spark, source_dir)
    updates_df = read_table(spark, source_dir, METRIC_UPDATES)

    warehouse = Warehouse(spark, str(tmp_path / "out"))
    table = prepare_source_table(warehouse, "t", metrics_df, PUBLISHER_DAY_KEY)
    for batch_id in range(num_batches):
        table.add(
            update_versions(
                updates_df.filter(f"update_id div {batch_size} = {batch_id}"),
                PUBLISHER_DAY_KEY,
            )
        )

    expected_df = apply_updates(metrics_df, updates_df, PUBLISHER_DAY_KEY)
    assert_same_rows(table.read().select(expected_df.columns), expected_df)
    rows_written = sum(
        pq.read_metadata(f).num_rows for f in Path(tmp_path, "out").rglob("*.parquet")
    )
    assert rows_written - len(base_rows) < 3 * len(update_rows)
    assert max(map(len, warehouse.parts("t").values())) <= MAX_PARTS_PER_PARTITION


def test_initial_load_uses_single_shuffle(spark, odd_dir, monkeypatch, capsys):
    original_replace = Warehouse.replace

    def explain_and_write(self, name, df, *args, is_gathered):
        df.explain()
        assert is_gathered
        original_replace(self, name, df.limit(0), *args)

    monkeypatch.setattr(Warehouse, "replace", explain_and_write)
    prepare_source_table(
        Warehouse(spark), "t", read_metrics(spark, odd_dir), PUBLISHER_DAY_KEY
    )
    assert capsys.readouterr().out.count("Exchange") == 1


def test_initial_load_splits_large_partition_across_tasks(
    spark, tmp_path, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(upserts, "TASK_ROWS", 10)
    base_rows = [metric("a", -2), *(metric(f"p{n}", -1) for n in range(100))]
    metrics_df = read_metrics(spark, write_sources(tmp_path, daily_metrics=base_rows))
    partition_df = prepare_source_table(
        Warehouse(spark), "t", metrics_df, PUBLISHER_DAY_KEY
    ).read([day(-1)])
    assert partition_df.count() == 100 and len(partition_df.inputFiles()) > 1
