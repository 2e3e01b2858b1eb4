SELECT *,
       CASE WHEN coalesce(new_revenue_cad, 0) <= 0 THEN 'withdrawn'
            WHEN new_revenue_cad > old_revenue_cad THEN 'raised'
            ELSE 'lowered' END AS kind
FROM (
    SELECT update_id,
           publisher_name,
           date,
           lag(u.revenue_cad, 1, d.revenue_cad) OVER history AS old_revenue_cad,
           u.revenue_cad AS new_revenue_cad
    FROM updates u
    LEFT JOIN days d USING (publisher_name, date)
    WINDOW history AS (PARTITION BY publisher_name, date ORDER BY reported_at, update_id)
)
WHERE old_revenue_cad > 0 AND new_revenue_cad IS DISTINCT FROM old_revenue_cad
