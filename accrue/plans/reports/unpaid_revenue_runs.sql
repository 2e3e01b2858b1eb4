WITH unpaid AS (
    SELECT *, if(lag(date) OVER series = date - 1, NULL, date) AS beginning
    FROM days
    WHERE age > 3 AND topsnap_views > 0 AND revenue_cad <= 0
    WINDOW series AS (PARTITION BY publisher_name ORDER BY date)
),
runs AS (
    SELECT *, max(beginning) OVER (PARTITION BY publisher_name ORDER BY date) AS start_date
    FROM unpaid
)
SELECT publisher_name,
       start_date,
       max(date) AS end_date,
       count(*) AS days,
       sum(topsnap_views)::BIGINT AS views,
       min(age) = 4 AS is_open,
       publisher_name IN (FROM excluded_publishers) AS is_excluded
FROM runs
GROUP BY publisher_name, start_date
