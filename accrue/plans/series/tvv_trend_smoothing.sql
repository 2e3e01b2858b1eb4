SELECT publisher_name,
       date,
       tvv,
       (lag(tvv, 1, tvv) OVER series + tvv + lead(tvv, 1, tvv) OVER series) / 3 AS smoothed_tvv
FROM gapless_points
WINDOW series AS (PARTITION BY publisher_name ORDER BY date)
