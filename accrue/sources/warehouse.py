"""Named Parquet tables with atomic commits, stored under a shared root directory.

Spark's overwrite mode deletes a table before writing the new one, so a job that fails in between
leaves nothing to read. Here each write goes to its own directory, and a small JSON commit file,
created last, lists the directories that make up the new table version::

    <root>/<name>/write=<id>/[date=<day>/]part-*.parquet
    <root>/<name>/_commits/0000000001.json

Nothing is deleted, so a DataFrame read before a write remains valid after it. Each table supports
only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from accrue.runtime import new_scratch_path, write_sequentially
from accrue.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class _Commit:
    number: int
    schema: dict
    folders: list[str]
    properties: dict


class Warehouse:
    """Versioned tables under ``root``, which defaults to a new directory in shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = str(root or new_scratch_path(spark))
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.absolute(root)
        self._seen: dict[str, int] = {}

    def exists(self, name: str) -> bool:
        return self.version(name) > 0

    def version(self, name: str) -> int:
        """Return the table's latest commit number, or 0 if it does not exist."""
        # Streams call this every micro-batch and have many commits, so list them only once.
        if name not in self._seen:
            files = self._files.names(f"{self.root}/{name}/_commits")
            self._seen[name] = sum(file.endswith(".json") for file in files)
        version = self._seen[name]
        while self._files.exists(self._commit_file(name, version + 1)):
            version += 1
        self._seen[name] = version
        return version

    def days(self, name: str) -> list[date]:
        """Return the sorted dates that have rows in a date-partitioned table."""
        return sorted(
            {_parse_partition_date(folder) for folder in self._required(name).folders}
        )

    def properties(self, name: str) -> dict:
        """Return the latest commit's properties, or an empty dict if the table does not exist."""
        commit = self._latest(name)
        return commit.properties if commit else {}

    def parts(
        self, name: str, dates: Iterable[date] | None = None
    ) -> dict[date, list[str]]:
        """Return the partition directories for each date, oldest first."""
        folders_by_date = defaultdict(list)
        for folder in _filter_partitions(self._required(name).folders, dates):
            folders_by_date[_parse_partition_date(folder)].append(folder)
        return folders_by_date

    def size(self, name: str, partition_dir: str) -> int:
        return self._files.size(f"{self.root}/{name}/{partition_dir}")

    def read(self, name: str, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the table. If ``dates`` is given, only those partitions are listed and scanned."""
        commit = self._required(name)
        return self._rows(name, commit, _filter_partitions(commit.folders, dates))

    def read_parts(self, name: str, partition_dirs: list[str]) -> DataFrame:
        return self._rows(name, self._required(name), partition_dirs)

    def read_with_properties(self, name: str) -> tuple[DataFrame, dict]:
        """Return the table's data and properties from the same commit."""
        commit = self._required(name)
        return self._rows(name, commit, commit.folders), commit.properties

    def replace(
        self,
        name: str,
        df: DataFrame,
        by_day: str | None = None,
        properties: dict | None = None,
        is_gathered: bool = False,
    ) -> None:
        """Create or replace a table, partitioned by the date column ``by_day`` if given.

        Set ``is_gathered`` to skip a shuffle when each date already spans few Spark partitions.
        """
        self._write(name, df, by_day, self._latest(name), [], properties, is_gathered)

    def replace_in_turns(
        self, name: str, dfs: Sequence[DataFrame], properties: dict | None = None
    ) -> None:
        """Create or replace a table with the union of ``dfs``, writing them sequentially."""
        version = self.version(name) + 1
        folder = _new_write_dir_name(version)
        write_sequentially(dfs, f"{self.root}/{name}/{folder}")
        self._record(
            name,
            _Commit(version, dfs[0].schema.jsonValue(), [folder], properties or {}),
        )

    def replace_days(
        self,
        name: str,
        df: DataFrame,
        dates: Iterable[date],
        properties: dict | None = None,
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, leaving other partitions untouched."""
        folders = self._required(name).folders if self.exists(name) else []
        self._exchange(name, df, "date", _filter_partitions(folders, dates), properties)

    def replace_parts(
        self, name: str, df: DataFrame, partition_dirs: list[str]
    ) -> None:
        self._exchange(name, df, "date", partition_dirs, None)

    def append(
        self, name: str, df: DataFrame, by_day: str, properties: dict | None = None
    ) -> list[date]:
        """Append to a date-partitioned table, creating it if needed. Returns the dates written."""
        return list(
            map(_parse_partition_date, self._exchange(name, df, by_day, [], properties))
        )

    def annotate(self, name: str, properties: dict) -> None:
        """Merge ``properties`` into the table's properties without changing its data."""
        previous_commit = self._required(name)
        merged_properties = previous_commit.properties | properties
        self._record(
            name,
            _Commit(
                previous_commit.number + 1,
                previous_commit.schema,
                previous_commit.folders,
                merged_properties,
            ),
        )

    def note(self, name: str, properties: dict) -> None:
        """Store ``properties`` under ``name`` as a metadata-only table."""
        empty_schema = StructType().jsonValue()
        self._record(
            name, _Commit(self.version(name) + 1, empty_schema, [], properties)
        )

    def replace_view(self, name: str, columns: Sequence[str] = ("*",)) -> None:
        """Create or replace a temporary view called ``name`` over the table's current version."""
        self.read(name).select(*columns).createOrReplaceTempView(name)

    def replace_lasting_view(self, name: str, view_name: str) -> None:
        """Create or replace a catalog view, visible to other sessions, over an unpartitioned table."""
        (folder,) = self._required(name).folders
        quoted_view = ".".join(map(_quote_identifier, view_name.split(".")))
        path = f"{self.root}/{name}/{folder}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_view} AS SELECT * FROM parquet.{_quote_identifier(path)}"
        )

    def folders(self, name: str) -> list[str]:
        """Return the Parquet directories of the table's current version, for external readers."""
        return [
            f"{self.root}/{name}/{folder}" for folder in self._required(name).folders
        ]

    def superseded(self, name: str) -> list[str]:
        """Return the directories referenced only by earlier versions, for a retention job."""
        previous_versions = range(1, self.version(name))
        historical_folders = {
            folder
            for version in previous_versions
            for folder in self._commit(name, version).folders
        }
        stale_folders = historical_folders - set(self._required(name).folders)
        return [f"{self.root}/{name}/{folder}" for folder in sorted(stale_folders)]

    def _rows(self, name: str, commit: _Commit, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not folders:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).filter(lit(False)).select(*null_columns)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        paths = [f"{self.root}/{name}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*schema.names)

    def _exchange(
        self,
        name: str,
        df: DataFrame,
        by_day: str,
        dropped_folders: list[str],
        properties: dict | None,
    ) -> list[str]:
        previous_commit = self._latest(name)
        dropped_set = set(dropped_folders)
        folders, previous_properties = (
            (previous_commit.folders, previous_commit.properties)
            if previous_commit
            else ([], {})
        )
        retained_folders = [folder for folder in folders if folder not in dropped_set]
        return self._write(
            name,
            df,
            by_day,
            previous_commit,
            retained_folders,
            previous_properties | (properties or {}),
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        by_day: str | None,
        previous_commit: _Commit | None,
        retained_folders: list[str],
        properties: dict | None,
        is_gathered: bool = False,
    ) -> list[str]:
        version = previous_commit.number + 1 if previous_commit else 1
        folder = _new_write_dir_name(version)
        path = f"{self.root}/{name}/{folder}"
        if by_day is None:
            df.write.parquet(path)
            new_folders = [folder]
        else:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            clustered_df = df if is_gathered else df.hint("rebalance", by_day)
            clustered_df.write.partitionBy(by_day).parquet(path)
            partitions = [
                entry
                for entry in self._files.names(path)
                if entry.startswith(f"{by_day}=")
            ]
            new_folders = [f"{folder}/{partition}" for partition in partitions]
        schema = df.schema.jsonValue()
        self._record(
            name,
            _Commit(version, schema, retained_folders + new_folders, properties or {}),
        )
        return new_folders

    def _record(self, name: str, commit: _Commit) -> None:
        self._files.create_text(
            self._commit_file(name, commit.number), json.dumps(asdict(commit))
        )

    def _commit_file(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/_commits/{version:010d}.json"

    def _commit(self, name: str, version: int) -> _Commit:
        return _Commit(
            **json.loads(self._files.read_text(self._commit_file(name, version)))
        )

    def _latest(self, name: str) -> _Commit | None:
        version = self.version(name)
        return self._commit(name, version) if version else None

    def _required(self, name: str) -> _Commit:
        commit = self._latest(name)
        if commit is None:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return commit


def _new_write_dir_name(version: int) -> str:
    return f"write={version}-{uuid.uuid4().hex}"


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def _filter_partitions(folders: list[str], dates: Iterable[date] | None) -> list[str]:
    if dates is None:
        return folders
    selected_dates = set(dates)
    return [
        folder for folder in folders if _parse_partition_date(folder) in selected_dates
    ]


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
