import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from accrue.operators.ordering import (
    exact_medians,
    add_row_numbers,
    add_running_totals,
    with_previous,
)
from tests.support import make_df, table

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def rows(spark):
    """Return skewed data in which one group holds most rows and spans many partitions."""
    rng = random.Random(3)
    return make_df(
        spark,
        key=rng.choices("abcd", weights=[1, 30, 3, 2], k=299) + ["e"],
        at=rng.sample(range(300), 300),
        value=[rng.choice([None, *range(9)]) for _ in range(299)] + [4],
    )


def test_running_totals_span_partitions(rows):
    filled_df = rows.fillna(0)
    actual = table(
        add_running_totals(filled_df, ["key"], ["at"], {"sum": col("value")}), "at"
    )
    grouped_values = table(filled_df, "at").groupby("key").value
    assert actual["sum"].tolist() == grouped_values.cumsum().tolist()
    assert actual.sum_total.tolist() == grouped_values.transform("sum").tolist()


def test_row_numbers_without_grouping_keys(rows):
    actual = table(add_row_numbers(rows, [], [desc("at")], "position"), "at")
    assert actual.position.tolist() == list(range(300, 0, -1))


def test_medians_are_exact(rows):
    for column in ("value", "at"):
        expected = (
            table(rows, "at").groupby("key")[column].agg(["count", "mean", "median"])
        )
        actual = table(exact_medians(rows, ["key"], column), "key").set_index("key")
        np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize("task_rows", [1, 100, 10_000])
def test_with_previous_is_independent_of_duplicates_and_partitioning(rows, task_rows):
    actual = with_previous(
        rows.union(rows), ["key"], ["at"], "value", "before", task_rows
    )
    expected = table(rows, "at").groupby("key").value.shift()
    np.testing.assert_array_equal(table(actual, "at").before, expected)
