WITH numbers AS (
    SELECT retained, -age AS date, topsnap_views, sold_impressions, total_time_viewed,
           COLUMNS('^demo_age_'), tvv, mature_audience
    FROM usable
    WHERE age BETWEEN 4 AND 63
)
SELECT feature,
       count(x) AS pairs,
       if(isfinite(corr(x, retained)), corr(x, retained), NULL) AS correlation
FROM numbers
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE retained)))
GROUP BY feature
