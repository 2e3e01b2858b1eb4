WITH versions AS (
    SELECT publisher_name, date, topsnap_views, revenue_cad, reported_at, received_at, update_id,
           DATE '2024-11-15' + unnest(range(30))::INTEGER AS run_date
    FROM (FROM updates UNION ALL BY NAME FROM days)
),
known AS (
    SELECT DISTINCT ON (run_date, publisher_name, date) *
    FROM versions
    WHERE update_id IS NULL OR received_at < run_date
    ORDER BY reported_at DESC NULLS LAST, update_id DESC
),
bases AS (
    SELECT run_date,
           publisher_name,
           max(date) AS basis_date,
           arg_max(revenue_cad * 0.5 / topsnap_views, date) AS per_view
    FROM known
    WHERE date < run_date - 3 AND topsnap_views > 0 AND revenue_cad > 0
    GROUP BY run_date, publisher_name
)
SELECT run_date,
       publisher_name,
       date,
       known.topsnap_views AS known_views,
       basis_date,
       per_view * known_views AS estimated_revenue_cad,
       if(u.update_id IS NULL, known.revenue_cad, u.revenue_cad) * 0.5 AS final_revenue_cad
FROM known
LEFT JOIN bases USING (run_date, publisher_name)
LEFT JOIN last_updates u USING (publisher_name, date)
WHERE run_date - date BETWEEN 1 AND 3 AND known.topsnap_views > 0
