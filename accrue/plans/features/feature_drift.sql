WITH numbers AS (
    SELECT feature, x, if(age > 63, x, NULL) AS earlier, if(age <= 63, x, NULL) AS later
    FROM (SELECT *, retained AS post_snap_revenue_cad FROM usable WHERE age BETWEEN 4 AND 123)
    UNPIVOT INCLUDE NULLS (
        x FOR feature IN (
            post_snap_revenue_cad, topsnap_views, demo_age_25_to_34, total_time_viewed, tvv,
            mature_audience
        )
    )
),
gaps AS (
    SELECT *,
           count(earlier) OVER up_to / nullif(count(earlier) OVER whole, 0)
               - count(later) OVER up_to / nullif(count(later) OVER whole, 0) AS gap
    FROM numbers
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
)
SELECT feature,
       count(earlier) AS old_rows,
       count(later) AS new_rows,
       avg(earlier) AS old_mean,
       avg(later) AS new_mean,
       max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY feature
