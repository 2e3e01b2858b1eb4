"""Read source tables and feeds with their declared schemas.

``source_dir`` is a directory containing a ``<name>.parquet`` file or directory for each source.
Use ``catalog:<database>`` to read tables from the session catalog instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_add, unix_micros
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

from accrue.sources.files import HadoopFileSystem
from accrue.sources.schemas import (
    DAILY_METRICS,
    EXCHANGE_RATES,
    EXCLUDED_PUBLISHERS,
    PUBLISHER_PROFILE,
    REVENUE_SHARE,
    Source,
)

CATALOG_PREFIX = "catalog:"


class SchemaError(ValueError):
    """A declared column is missing from a source or has the wrong type."""


@dataclass(frozen=True)
class ReportSources:
    """The five input tables of the revenue report."""

    metrics: DataFrame
    share: DataFrame
    profile: DataFrame
    rates: DataFrame
    excluded: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> ReportSources:
        """Validate and read all five tables up front, so a job fails fast on an invalid source."""
        return cls(
            metrics=read_table(spark, source_dir, DAILY_METRICS),
            share=read_table(spark, source_dir, REVENUE_SHARE),
            profile=read_table(spark, source_dir, PUBLISHER_PROFILE),
            rates=read_table(spark, source_dir, EXCHANGE_RATES),
            excluded=read_table(spark, source_dir, EXCLUDED_PUBLISHERS),
        )


def validate_schema(source: Source, actual_schema: StructType) -> None:
    """Raise a ``SchemaError`` listing any missing or mistyped columns."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for name, expected_type in source.columns.items():
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif _normalize_timestamp_type(actual_types[name]) != expected_type:
            errors.append(
                f"column {name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{source.name}: {'; '.join(errors)}")


def read_table(spark: SparkSession, source_dir: str, source: Source) -> DataFrame:
    """Read a source's declared columns. Raises ``SchemaError`` if one is missing or mistyped."""
    if str(source_dir).startswith(CATALOG_PREFIX):
        return _conform_to_schema(
            spark.read.table(_table_name(source_dir, source)), source
        )
    path = _resolve_and_validate_path(spark, source_dir, source)
    return spark.read.schema(source.schema).parquet(path).select(*source.columns)


def read_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, DAILY_METRICS)


def read_stream(
    spark: SparkSession,
    source_dir: str,
    source: Source,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read the same rows as ``read_table``, as a stream that picks up new files as they arrive."""
    if str(source_dir).startswith(CATALOG_PREFIX):
        return _conform_to_schema(
            spark.readStream.table(_table_name(source_dir, source)), source
        )
    path = _resolve_and_validate_path(spark, source_dir, source)
    if not HadoopFileSystem(spark, path).is_folder(path):
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = f"{source_dir}/{{{source.name}.parquet}}"
    # By default, Spark skips files more than a week older than the newest one it has seen.
    options = {"maxFilesPerTrigger": max_files_per_trigger, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(source.schema).options(**options)
    return reader.parquet(path).select(*source.columns)


def _table_name(source_dir: str, source: Source) -> str:
    return f"{source_dir.removeprefix(CATALOG_PREFIX)}.{source.name}"


def _conform_to_schema(df: DataFrame, source: Source) -> DataFrame:
    validate_schema(source, df.schema)
    timestamp_columns = [
        field.name for field in df.schema if field.dataType == TimestampType()
    ]
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_columns = {
        name: timestamp_add("MICROSECOND", unix_micros(name), epoch)
        for name in timestamp_columns
    }
    return df.withColumns(utc_columns).select(*source.columns)


def _resolve_and_validate_path(
    spark: SparkSession, source_dir: str, source: Source
) -> str:
    path = f"{source_dir}/{source.name}.parquet"
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"the source table {path} does not exist")
    # Validate the file schema, since reading with an explicit one fills missing columns with nulls.
    validate_schema(source, spark.read.parquet(path).schema)
    return path


def _normalize_timestamp_type(data_type: DataType) -> DataType:
    """Treat ``TimestampType`` as ``TimestampNTZType``, since it can be read as UTC wall-clock time."""
    return TimestampNTZType() if data_type == TimestampType() else data_type
