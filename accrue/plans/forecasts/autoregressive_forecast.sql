WITH models AS (
    SELECT y.publisher_name,
           min(y.age) AS last_age,
           arg_max(y.tvv, y.date) AS level,
           count(x.tvv) AS pairs,
           pairs >= 10 AND min(x.tvv) < max(x.tvv)
               AND abs(regr_slope(y.tvv, x.tvv)) < 1 - 1e-12 AS fits,
           if(fits, regr_intercept(y.tvv, x.tvv), 0) AS intercept,
           if(fits, regr_slope(y.tvv, x.tvv), 1) AS slope
    FROM model_points y
    LEFT JOIN model_points x ON x.publisher_name = y.publisher_name AND x.date = y.date - 1
    GROUP BY y.publisher_name
)
SELECT publisher_name,
       DATE '2024-11-15' - back AS date,
       pairs,
       intercept,
       slope,
       if(fits, mean + (level - mean) * slope ^ (last_age - back), level) AS forecast_value
FROM (SELECT *, intercept / nullif(1 - slope, 0) AS mean, unnest([1, 2, 3]) AS back FROM models)
