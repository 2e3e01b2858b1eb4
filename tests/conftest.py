from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from accrue.catalog import discover_jobs
from accrue.statements import with_shared_relations
from tests.odd_data import make_edge_case_tables
from tests.support import cluster_settings, data_dir, run_sql, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a time zone far from UTC to catch jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark) -> Iterator[None]:
    with cluster_settings(spark):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def result(spark, sample_dir) -> Callable[[str], pd.DataFrame]:
    """Return a cached function that runs a job on the sample data, preserving its row order."""
    return functools.cache(
        lambda job_name: discover_jobs()[job_name](spark, sample_dir)
        .toArrow()
        .to_pandas()
    )


@pytest.fixture(scope="session")
def query(sample_dir) -> Callable[[str], pd.DataFrame]:
    """Return a function that runs a DuckDB query on the sample data."""
    return lambda sql: run_sql(with_shared_relations(sql), sample_dir).to_pandas()
