WITH moves AS (
    SELECT *, (tvv - lag(tvv) OVER series) ^ 2 / (date - lag(date) OVER series) AS daily
    FROM model_points
    WINDOW series AS (PARTITION BY publisher_name ORDER BY date)
),
models AS (
    SELECT publisher_name, max(date) AS last_date, arg_max(tvv, date) AS level, avg(daily) AS daily
    FROM moves
    GROUP BY publisher_name
)
SELECT publisher_name,
       DATE '2024-11-15' - back AS date,
       (date - last_date)::INTEGER AS days_ahead,
       level AS forecast_value,
       level - 1.644853627 * sqrt(daily * days_ahead) AS lower_bound,
       level + 1.644853627 * sqrt(daily * days_ahead) AS upper_bound
FROM (SELECT *, unnest([1, 2, 3]) AS back FROM models)
