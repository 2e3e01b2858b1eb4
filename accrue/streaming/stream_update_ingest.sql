SELECT received_at::DATE AS received_date,
       count(*) FILTER (is_keyed) AS accepted,
       count(*) - accepted AS rejected,
       count(*) FILTER (is_keyed AND received_at > reported_at + INTERVAL 1 HOUR) AS delayed,
       count(DISTINCT publisher_name) FILTER (is_keyed) AS publishers
FROM (
    SELECT DISTINCT *, date IS NOT NULL AND publisher_name IS NOT NULL AS is_keyed
    FROM metric_updates
)
GROUP BY received_date
