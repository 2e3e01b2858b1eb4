SELECT publisher_name,
       date_trunc('quarter', date)::DATE AS quarter_start,
       count(*) AS points,
       avg(tvv) AS mean_tvv,
       median(tvv) AS median_tvv,
       stddev_samp(tvv) AS stddev_tvv,
       if(count(*) > 1, regr_slope(tvv, -age), NULL) AS slope_per_day
FROM points
GROUP BY publisher_name, quarter_start
