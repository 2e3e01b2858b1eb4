SELECT date,
       count(*) AS publishers,
       count(*) FILTER (is_paid) AS paid_publishers,
       coalesce(sum(topsnap_views), 0)::BIGINT AS views,
       coalesce(sum(revenue_cad * 0.5), 0) AS retained_revenue_cad,
       sum(revenue_cad * 0.5) FILTER (is_paid) / sum(topsnap_views) FILTER (is_paid) * 10000
           AS paid_tvv
FROM (SELECT *, topsnap_views > 0 AND revenue_cad > 0 AS is_paid FROM last_updates)
GROUP BY date
