"""Merge-on-read tables whose upsert cost is proportional to the size of the changes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from accrue.functions.literals import timestamp_ntz_literal
from accrue.operators.versions import (
    extract_to_versions,
    merge_versions,
    update_versions,
)
from accrue.runtime import TASK_ROWS, Materializer, keep
from accrue.sources.origins import fingerprint
from accrue.sources.warehouse import Warehouse

MAX_PARTS_PER_PARTITION = 8


@dataclass(frozen=True)
class UpsertTable:
    """A date-partitioned table where each batch appends a part and parts are merged on read.

    ``merge`` reduces rows to one per key and must accept its own output. If it is commutative,
    associative and idempotent, the table's contents do not depend on batch boundaries, compaction
    timing, or a batch being replayed after a restart.
    """

    warehouse: Warehouse
    name: str
    merge: Callable[[DataFrame], DataFrame]

    def add(self, changes: DataFrame, properties: dict | None = None) -> list[date]:
        """Merge and append ``changes``, reading them once, and return the affected dates."""
        days = self.warehouse.append(self.name, self.merge(changes), "date", properties)
        parts_to_compact = [
            part
            for parts in self.warehouse.parts(self.name, days).values()
            if len(parts) > MAX_PARTS_PER_PARTITION
            for part in self._worth_folding(parts)
        ]
        if parts_to_compact:
            compacted_df = self.merge(
                self.warehouse.read_parts(self.name, parts_to_compact)
            )
            self.warehouse.replace_parts(self.name, compacted_df, parts_to_compact)
        return days

    def read(
        self, days: Iterable[date] | None = None, store: Materializer | None = None
    ) -> DataFrame:
        """Return one row per key. Partitions with a single part are read without a shuffle.

        Other partitions are merged on every action, or only once if ``store`` is given.
        """
        partitions = self.warehouse.parts(self.name, days).values()
        single_part_df = self.warehouse.read_parts(
            self.name, [first for first, *rest in partitions if not rest]
        )
        parts_to_merge = [
            part for parts in partitions if len(parts) > 1 for part in parts
        ]
        if not parts_to_merge:
            return single_part_df
        merged_df = self.merge(self.warehouse.read_parts(self.name, parts_to_merge))
        return single_part_df.unionByName(store(merged_df) if store else merged_df)

    def _worth_folding(self, parts: list[str]) -> list[str]:
        """Select the newest parts for compaction, stopping at one larger than their combined size.

        This limits write amplification: a row is rewritten about once each time its part doubles.
        """
        sizes = [self.warehouse.size(self.name, part) for part in parts]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return parts[start:]


def prepare_source_table(
    warehouse: Warehouse,
    name: str,
    extract: DataFrame,
    keys: Sequence[str],
    received_before: date = date.max,
) -> UpsertTable:
    """Prepare a source table for upserting the updates received before ``received_before``.

    A table from an earlier run is reused only if it was initialized from the same extract and
    contains no updates past the cutoff. Otherwise it is rebuilt from the extract.
    """
    # The fingerprint scan also counts the rows of the largest date, used only to size the tasks.
    observation = Observation()
    largest_day = expr("approx_top_k(date, 1)").alias("fullest_day")
    extract_fingerprint = fingerprint(extract.observe(observation, largest_day))
    stored_properties = warehouse.properties(name)
    cutoff = received_before.isoformat()
    if (
        stored_properties.get("extract") != extract_fingerprint
        or stored_properties["received_before"] > cutoff
    ):
        max_daily_rows = max(
            (day["count"] for day in observation.get["fullest_day"]), default=0
        )
        versions = extract_to_versions(
            _deduplicate_and_repartition(extract, keys, max_daily_rows // TASK_ROWS + 1)
        )
        initial_properties = {"extract": extract_fingerprint, "received_before": cutoff}
        warehouse.replace(name, versions, "date", initial_properties, is_gathered=True)
    elif stored_properties["received_before"] < cutoff:
        warehouse.annotate(name, {"received_before": cutoff})
    return UpsertTable(warehouse, name, lambda df: merge_versions(df, keys))


def materialize_source_as_of(
    warehouse: Warehouse,
    name: str,
    extract: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    as_of_date: date,
) -> DataFrame:
    """Upsert the updates received before ``as_of_date`` into a source table and return its rows."""
    table = prepare_source_table(warehouse, name, extract, keys, as_of_date)
    table.add(
        update_versions(
            updates.filter(col("received_at") < timestamp_ntz_literal(as_of_date)), keys
        )
    )
    return table.read(store=keep)


def _deduplicate_and_repartition(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Drop exact duplicates and cluster each date into a few tasks, in a single shuffle.

    Map-side aggregation removes duplicates within a task before they are shuffled.
    """
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    grouped_df = df.groupBy("date", bucket).agg(collect_set(struct("*")).alias("rows"))
    return grouped_df.select(inline("rows"))
