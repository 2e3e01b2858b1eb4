WITH metric_counts AS (
    SELECT count(*) AS rows_checked,
           count(*) - (SELECT count(*) FROM days) AS repeated_row,
           count(*) FILTER (topsnap_views IS NULL OR topsnap_views <= 0) AS no_views,
           count(*) FILTER (demo_age_25_to_34 IS NULL OR demo_age_25_to_34 <= 0) AS no_audience,
           count(*) FILTER (list_count([*COLUMNS('^demo_age_')]) < 5) AS null_age,
           count(*) FILTER (date < DATE '2024-11-12' AND revenue_cad IS NULL) AS null_revenue,
           count(*) FILTER (date < DATE '2024-11-12' AND revenue_cad <= 0) AS no_revenue
    FROM daily_metrics
),
share_counts AS (
    SELECT count(*) AS rows_checked,
           count(*) - (SELECT count(*) FROM payments) AS repeated_row,
           count(*) - count(net_proceeds) AS null_proceeds
    FROM revenue_share
)
SELECT 'daily_metrics' AS table_name, rule, rows_checked, rows_failed
FROM metric_counts UNPIVOT (rows_failed FOR rule IN (COLUMNS(* EXCLUDE rows_checked)))
UNION ALL
SELECT 'revenue_share', rule, rows_checked, rows_failed
FROM share_counts UNPIVOT (rows_failed FOR rule IN (repeated_row, null_proceeds))
UNION ALL
SELECT 'publisher_profile', 'null_split', count(*), count(*) - count(general_show_split)
FROM publisher_profile
UNION ALL
SELECT 'exchange_rates', 'null_rate', count(*), count(*) - count(cad)
FROM exchange_rates
