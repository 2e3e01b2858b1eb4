"""Cluster runtime utilities: shared scratch space, durable materialization and concurrency."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from threading import Lock
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Item = TypeVar("Item")
Result = TypeVar("Result")
# Writes DataFrames with the same schema sequentially and returns their materialized union.
Materializer = Callable[..., DataFrame]

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Maximum number of rows from one group that a single task should process.
TASK_ROWS = 250_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per session: the number of active writes that need cleanup, and the config value to restore.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="accrue-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/accrue-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, so it survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives the join planner accurate sizes.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sequentially(turns: Iterable[DataFrame], path: str, **options: Any) -> None:
    """Write DataFrames to a new directory one at a time, cleaning up shuffle files after each."""
    for i, df in enumerate(turns):
        with _enable_shuffle_cleanup(df.sparkSession):
            df.write.options(**options).parquet(path, "append" if i else "error")


def keep(*turns: DataFrame) -> DataFrame:
    """Materialize the union of the given DataFrames and clean up their shuffle files."""
    return _stored(turns, new_scratch_path(turns[0].sparkSession))


class Scratch:
    """A temporary directory in shared scratch space, deleted when the ``with`` block exits.

    Materialized tables survive executor loss and truncate the lineage, so upstream shuffle files
    are released immediately and a job only needs enough disk for its largest step.

    Aggregates that are joined back to their input are also materialized. Otherwise the join would
    reuse the aggregate's partitioning, and Spark could not split a skewed key.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)
        self._numbers = count()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.clear()

    def clear(self) -> None:
        """Delete all tables in this scratch directory."""
        sc = self._spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def store(self, *turns: DataFrame, **options: Any) -> DataFrame:
        """Materialize DataFrames for use within the block. ``options`` go to the Parquet writer."""
        return _stored(turns, f"{self._folder}/{next(self._numbers)}", **options)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` so that it remains readable after the block exits."""
        return keep(df)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Mapping[Key, Item],
    max_workers: int = 6,
) -> dict[Key, Result]:
    """Apply ``func`` to each value, submitting Spark jobs from up to ``max_workers`` threads."""
    # Every call gets its own copy of the caller's job group and scheduler pool.
    with_local_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {
            key: pool.submit(with_local_properties(func), item)
            for key, item in items.items()
        }
        try:
            return {key: future.result() for key, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return list(
        map_concurrently(spark, lambda step: step(), dict(enumerate(steps))).values()
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with its tasks, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _stored(turns: tuple[DataFrame, ...], path: str, **options: Any) -> DataFrame:
    write_sequentially(turns, path, **options)
    return turns[0].sparkSession.read.schema(turns[0].schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    with _shuffle_cleanup_lock:
        active_writes, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        _shuffle_cleanup_state[spark] = active_writes + 1, original_value
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            active_writes, original_value = _shuffle_cleanup_state.pop(spark)
            if active_writes > 1:
                _shuffle_cleanup_state[spark] = active_writes - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)
