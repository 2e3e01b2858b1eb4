WITH forecasts AS (
    SELECT publisher_name, max(date) AS last_date, arg_max(tvv, date) AS forecast_tvv
    FROM points
    WHERE age BETWEEN 7 AND 126
    GROUP BY publisher_name
),
misses AS (
    SELECT forecasts.*, forecast_tvv - tvv AS miss
    FROM forecasts
    LEFT JOIN (FROM days WHERE age BETWEEN 4 AND 6) USING (publisher_name)
)
SELECT publisher_name,
       last_date,
       forecast_tvv,
       count(miss) AS pairs,
       avg(abs(miss)) AS mae,
       avg(miss * miss) AS mse,
       sqrt(mse) AS rmse
FROM misses
GROUP BY publisher_name, last_date, forecast_tvv
