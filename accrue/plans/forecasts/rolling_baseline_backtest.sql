WITH targets AS (SELECT *, unnest([1, 2, 3]) AS horizon FROM points),
misses AS (
    SELECT t.date, 'last_value' AS method, horizon, p.tvv - t.tvv AS miss
    FROM targets t
    ASOF JOIN points p ON p.publisher_name = t.publisher_name AND p.date <= t.date - horizon
    UNION ALL
    SELECT t.date, 'week_mean', horizon, avg(p.tvv) - t.tvv
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS back FROM targets) t
    JOIN points p ON p.publisher_name = t.publisher_name AND p.date = t.date - horizon - back
    GROUP BY t.publisher_name, t.date, t.tvv, horizon
    UNION ALL
    SELECT t.date, 'same_weekday', horizon, p.tvv - t.tvv
    FROM targets t
    JOIN points p ON p.publisher_name = t.publisher_name AND p.date = t.date - 7
)
SELECT date_trunc('month', date)::DATE AS month,
       method,
       horizon,
       count(*) AS pairs,
       avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM misses
GROUP BY ALL
