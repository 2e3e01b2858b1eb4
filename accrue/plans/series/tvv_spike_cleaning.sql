SELECT publisher_name,
       date,
       tvv,
       local_median,
       abs(tvv - local_median) > greatest(3 * 1.4826 * spread, 0.2 * local_median) AS is_outlier,
       if(is_outlier, local_median, tvv) AS cleaned_tvv
FROM (
    SELECT *, median(tvv) OVER near AS local_median, mad(tvv) OVER near AS spread
    FROM points
    WINDOW near AS (
        PARTITION BY publisher_name ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
    )
)
