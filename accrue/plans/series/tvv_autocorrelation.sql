SELECT later.publisher_name,
       lag_days,
       count(earlier.tvv) AS pairs,
       if(pairs >= 3 AND isfinite(corr(earlier.tvv, later.tvv)), corr(earlier.tvv, later.tvv), NULL)
           AS correlation
FROM (SELECT *, unnest([1, 2, 3, 7, 14, 28, 91]) AS lag_days FROM points) later
LEFT JOIN points earlier
       ON earlier.publisher_name = later.publisher_name AND earlier.date = later.date - lag_days
GROUP BY later.publisher_name, lag_days
