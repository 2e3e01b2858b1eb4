SELECT publisher_name,
       feature,
       count(x) AS pairs,
       if(pairs >= 3 AND isfinite(corr(x, retained)), corr(x, retained), NULL) AS correlation
FROM usable
UNPIVOT INCLUDE NULLS (
    x FOR feature IN (topsnap_views, demo_age_25_to_34, total_time_viewed, tvv, mature_audience)
)
WHERE age BETWEEN 4 AND 63
GROUP BY publisher_name, feature
