SELECT publisher_name, date, tvv, gap_days > 0 AS is_filled, gap_days
FROM gapless_points
