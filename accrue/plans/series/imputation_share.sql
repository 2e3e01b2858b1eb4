SELECT publisher_name,
       count(revenue_cad) FILTER (age <= 63) AS observed_days,
       if(max(revenue_cad) > 0, 3, 0)::BIGINT AS imputed_days,
       imputed_days / (imputed_days + observed_days) AS imputed_share,
       19 * imputed_days <= observed_days AS within_limit
FROM days
WHERE age BETWEEN 4 AND 123 AND topsnap_views > 0
GROUP BY publisher_name
HAVING observed_days + imputed_days > 0
