WITH watched AS (FROM updates WHERE date >= DATE '2024-11-15')
SELECT publisher_name,
       date,
       if(max(revenue_cad) > 0, 'closed', 'open') AS status,
       first(update_id ORDER BY reported_at, update_id) FILTER (revenue_cad > 0)
           AS closing_update_id,
       (min(reported_at::DATE - date) FILTER (revenue_cad > 0))::INTEGER AS lag_days
FROM watched
WHERE date + 4 <= (SELECT max(reported_at) FROM watched)
GROUP BY publisher_name, date
HAVING max(topsnap_views) > 0 AND count(*) FILTER (revenue_cad > 0 AND reported_at < date + 4) = 0
