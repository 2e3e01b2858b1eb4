WITH past AS (FROM usable WHERE age BETWEEN 7 AND 66),
misses AS (
    SELECT retained,
           topsnap_views * coalesce(
               (
                   SELECT sum(past.retained) / sum(past.topsnap_views)
                   FROM past
                   WHERE past.publisher_name = usable.publisher_name
               ),
               (SELECT sum(past.retained) / sum(past.topsnap_views) FROM past)
           ) - retained AS miss
    FROM usable
    WHERE age BETWEEN 4 AND 6
)
SELECT (SELECT count(*) FROM past) AS train_rows,
       count(*) AS test_rows,
       avg(abs(miss)) AS mean_absolute_error,
       median(abs(miss)) AS median_absolute_error,
       avg(miss * miss) AS mean_squared_error,
       sqrt(mean_squared_error) AS rmse,
       1 - mean_squared_error / nullif(var_pop(retained), 0) AS r2_score
FROM misses
