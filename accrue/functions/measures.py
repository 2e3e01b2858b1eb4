"""Business measures. Each returns null for a null input or a zero denominator.

TVV (total view value) is retained revenue per 10,000 views. It is far more stable from day to day
than revenue, which makes it the better forecasting target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, signum, try_divide, when

# The share of gross revenue that the platform pays out, and the number of views per TVV unit.
RETAINED_SHARE = 0.5
VIEWS_PER_UNIT = 10_000


def retained_revenue(gross: Column, share: float = RETAINED_SHARE) -> Column:
    """Return the revenue retained after deducting the platform's share."""
    return gross * share


def unit_rate(
    amount: Column, views: Column, views_per_unit: int = VIEWS_PER_UNIT
) -> Column:
    """Return ``amount`` per ``views_per_unit`` views, keeping zero and negative results."""
    return try_divide(amount, views) * views_per_unit


def guarded_unit_rate(
    amount: Column, views: Column, views_per_unit: int = VIEWS_PER_UNIT
) -> Column:
    """Return the unit rate, or null unless both inputs are positive, as it is then meaningless."""
    return when((amount > 0) & (views > 0), unit_rate(amount, views, views_per_unit))


def rate_to_amount(
    rate: Column, views: Column, views_per_unit: int = VIEWS_PER_UNIT
) -> Column:
    """Return the amount earned by ``views`` at the given unit rate."""
    return rate / views_per_unit * views


def audience_share_of_buckets(
    selected: Sequence[str], buckets: Sequence[str], scale: int = 4
) -> Column:
    """Return the ``selected`` buckets' share of all ``buckets``, rounded half away from zero."""
    # Scale before dividing to keep halves exact without the cost of per-row decimal arithmetic.
    scaled = try_divide(_total(selected) * 10**scale, _total(buckets))
    return (scaled + signum(scaled) / 2).try_cast("long") / 10**scale


def convert_currency(amount: Column, exchange_rate: Column) -> Column:
    """Convert an amount from the payer's currency to the reporting currency."""
    return amount * exchange_rate


def apply_split(revenue: Column, split: Column) -> Column:
    """Apply a publisher's split to retained revenue to get net proceeds."""
    return revenue * split


def _total(columns: Sequence[str]) -> Column:
    first, *rest = (col(name).cast("double") for name in columns)
    return sum(rest, first)
