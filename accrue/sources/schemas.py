"""Schemas and key columns of the source tables and update feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PUBLISHER = "publisher_name"
PUBLISHER_DAY_KEY = [PUBLISHER, "date"]
PAGE_DAY_KEY = ["page_name", "date"]

# Viewers by age. Despite its name, the first column counts those under 18.
AGE_COLUMNS = [
    "demo_age_18_to_17",
    "demo_age_18_to_24",
    "demo_age_25_to_34",
    "demo_age_35_plus",
    "demo_age_unknown",
]
MATURE_AGE_COLUMNS = ["demo_age_25_to_34", "demo_age_35_plus"]


@dataclass(frozen=True)
class Source:
    """A source table and its required columns."""

    name: str
    columns: dict[str, DataType]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )


DAILY_METRICS = Source(
    "daily_metrics",
    {
        "date": DateType(),
        PUBLISHER: StringType(),
        "topsnap_views": LongType(),
        "sold_impressions": LongType(),
        "revenue_cad": DoubleType(),
        "total_time_viewed": LongType(),
        **dict.fromkeys(AGE_COLUMNS, LongType()),
    },
)
REVENUE_SHARE = Source(
    "revenue_share",
    {"date": DateType(), "page_name": StringType(), "net_proceeds": DoubleType()},
)
PUBLISHER_PROFILE = Source(
    "publisher_profile", {PUBLISHER: StringType(), "general_show_split": DoubleType()}
)
EXCHANGE_RATES = Source("exchange_rates", {"date": DateType(), "cad": DoubleType()})
EXCLUDED_PUBLISHERS = Source("excluded_publishers", {PUBLISHER: StringType()})

# Each feed row is a complete new version of a source row, preceded by these metadata columns.
_UPDATE_COLUMNS = {
    "update_id": LongType(),
    "reported_at": TimestampNTZType(),
    "received_at": TimestampNTZType(),
}
METRIC_UPDATES = Source("metric_updates", _UPDATE_COLUMNS | DAILY_METRICS.columns)
SHARE_UPDATES = Source("share_updates", _UPDATE_COLUMNS | REVENUE_SHARE.columns)
