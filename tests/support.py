"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path
from types import ModuleType

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from accrue.periods import DEFAULT_RUN_DATE
from accrue.sources import schemas

SOURCES = (
    schemas.DAILY_METRICS,
    schemas.REVENUE_SHARE,
    schemas.PUBLISHER_PROFILE,
    schemas.EXCHANGE_RATES,
    schemas.EXCLUDED_PUBLISHERS,
    schemas.METRIC_UPDATES,
    schemas.SHARE_UPDATES,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_call(
    monkeypatch, module: ModuleType, name: str, call: int = 1
) -> Iterator[None]:
    """Patch ``module.name`` to raise ``SimulatedCrash`` on invocation number ``call`` (1-based)."""
    original = getattr(module, name)
    call_counter = itertools.count(1)

    def wrapper(*args):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args)

    with monkeypatch.context() as patch:
        patch.setattr(module, name, wrapper)
        yield


@contextmanager
def cluster_settings(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs: many partitions, small Arrow batches and no auto-broadcast joins."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle bytes its tasks write."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        # Run a trivial job, because executor totals are updated when a stage completes.
        spark.range(1).collect()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its tasks read from files."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def run_jobs(
    spark: SparkSession, source_dir: str, jobs: dict[str, Callable]
) -> dict[str, Future]:
    """Run jobs concurrently, since each leaves most cores idle. Futures hold results or errors."""

    def run_job(job: Callable) -> pa.Table:
        return job(spark, source_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, job) for name, job in jobs.items()}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: int) -> date:
    """Return the date ``offset`` days after the default run date."""
    return DEFAULT_RUN_DATE + timedelta(days=offset)


def make_timestamp(offset: int, hours: float = 12) -> datetime:
    return datetime.combine(day(offset), time()) + timedelta(hours=hours)


def metric(
    name: str | None, offset: int | None, revenue=20.0, views=10_000, **overrides
) -> dict:
    """Build a daily metrics row. The defaults give a TVV of 10."""
    return {
        "date": None if offset is None else day(offset),
        "publisher_name": name,
        "topsnap_views": views,
        "sold_impressions": 500,
        "revenue_cad": revenue,
        "total_time_viewed": 5_000_000_000,
        **dict(zip(schemas.AGE_COLUMNS, (10, 20, 30, 25, 15))),
        **overrides,
    }


def make_update(
    update_id: int, row: dict, reported: datetime, received: datetime | None = None
) -> dict:
    timestamps = {"reported_at": reported, "received_at": received or reported}
    return {"update_id": update_id, **timestamps, **row}


def write_part(
    source_dir: Path, source: schemas.Source, rows: Iterable[dict], part: int = 0
) -> None:
    """Write one Parquet part file to a source table's directory."""
    table_dir = Path(source_dir, f"{source.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(source.schema))
    pq.write_table(arrow_table, table_dir / f"part-{part}.parquet")


def write_sources(source_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all seven source tables. Any not given in ``tables`` are written empty."""
    for source in SOURCES:
        write_part(source_dir, source, tables.get(source.name, []))
    return str(source_dir)


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def points(
    spark: SparkSession, last: int = -4, **series: Sequence[float | None]
) -> DataFrame:
    """Build a daily TVV series per publisher, ending at offset ``last``. ``None`` skips a day."""
    rows = [
        (name, day(last - len(values) + 1 + i), float(value))
        for name, values in series.items()
        for i, value in enumerate(values)
        if value is not None
    ]
    return make_df(spark, **dict(zip(("publisher_name", "date", "tvv"), zip(*rows))))


def table(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert ``df`` to a pandas DataFrame sorted by ``sort_columns``."""
    return (
        df.toArrow().to_pandas().sort_values(list(sort_columns)).reset_index(drop=True)
    )


def run_sql(sql: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for source in SOURCES:
            path = Path(source_dir, f"{source.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(source.name)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order, within float tolerance."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    left, right = (
        [(field.name, str(field.type)) for field in data.schema] for data in tables
    )
    assert left == right, f"{left} != {right}"
    exact_columns = [name for name, dtype in left if "double" not in dtype]
    sort_keys = [
        (name, "ascending")
        for name in exact_columns + [n for n, dtype in left if dtype == "double"]
    ]
    left, right = (data.sort_by(sort_keys) for data in tables)
    pd.testing.assert_frame_equal(
        left.to_pandas(), right.to_pandas(), rtol=1e-9, atol=1e-9
    )
    assert all(left[name].equals(right[name]) for name in exact_columns)
    assert all(
        left[name].null_count == right[name].null_count for name in left.column_names
    )
