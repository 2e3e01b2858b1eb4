"""Helpers for literals that ``lit`` does not handle well."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def array_literal(values: list, element_type: str) -> Column:
    """Build a single array literal. ``lit`` would create an expression for every element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal with no time zone conversion. Dates map to midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_in(dates: Sequence[date]) -> Column:
    """Build a ``date IN (...)`` predicate that Spark can push down to the scan."""
    date_literals = ", ".join(f"DATE'{day}'" for day in dates)
    return expr(f"date IN ({date_literals})") if dates else lit(False)
