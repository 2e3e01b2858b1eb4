SELECT publisher_name,
       count(*) AS days,
       count(wait) AS settled_days,
       count(*) FILTER (wait > 3) AS over_3_days,
       count(*) FILTER (wait > 7) AS over_7_days,
       median(wait) AS median_lag,
       max(wait)::INTEGER AS max_lag
FROM (
    SELECT publisher_name, min(received_at::DATE - date) FILTER (revenue_cad > 0) AS wait
    FROM updates
    WHERE date >= DATE '2024-11-15'
    GROUP BY publisher_name, date
)
GROUP BY publisher_name
