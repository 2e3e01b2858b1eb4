import numpy as np
import pandas as pd
import pytest
from accrue.plans.reports.uncertainty import revenue_estimate_intervals
from accrue.statements import with_shared_relations
from tests.support import data_dir, run_sql, table

PUBLISHER_DAY_KEY = ["publisher_name", "date"]
REPORT_INPUTS_SQL = """
WITH modelled AS (SELECT DISTINCT publisher_name FROM model_points),
wanted AS (
    SELECT publisher_name, date, tvv AS observed_tvv FROM days WHERE age > 3 AND topsnap_views > 0
    UNION ALL
    SELECT publisher_name, DATE '2024-11-15' - unnest([1, 2, 3]), NULL FROM modelled
),
actuals AS (
    FROM days
    LEFT JOIN payments USING (publisher_name, date)
    LEFT JOIN exchange_rates USING (date)
    LEFT JOIN publisher_profile USING (publisher_name)
    WHERE has_audience
)
SELECT publisher_name, date, observed_tvv, retained, topsnap_views, tvv, general_show_split,
       net_proceeds * cad AS paid,
       coalesce(
           date >= DATE '2024-11-12'
           OR retained <= 0 AND (age <= 7 OR publisher_name NOT IN (FROM excluded_publishers)),
           false
       ) AS is_estimated
FROM wanted
LEFT JOIN actuals USING (publisher_name, date)
"""
GROUND_TRUTH_SQL = """
SELECT publisher_name, date, revenue_cad / 2 AS truth FROM last_updates WHERE revenue_cad > 0
"""


@pytest.fixture(scope="module")
def truths(query):
    return query(GROUND_TRUTH_SQL)


def test_interval_coverage_is_near_90_percent_in_every_estimate_quintile(spark):
    source_dir = data_dir("sf0.1")
    intervals = table(revenue_estimate_intervals(spark, source_dir), "date")
    joined = intervals.merge(
        run_sql(with_shared_relations(GROUND_TRUTH_SQL), source_dir).to_pandas()
    )
    is_covered = joined.truth.between(joined.lower_bound, joined.upper_bound)
    coverage = is_covered.groupby(
        pd.qcut(joined.estimated_revenue_cad, 5, labels=False)
    ).mean()
    assert coverage.between(0.85, 0.95).all(), coverage
