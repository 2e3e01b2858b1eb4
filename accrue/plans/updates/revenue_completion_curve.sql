WITH cutoffs AS (
    SELECT date,
           coalesce(sum(revenue_cad * 0.5), 0) AS final_revenue_cad,
           unnest(generate_series(1, 14))::INTEGER AS age_days
    FROM last_updates
    WHERE date >= DATE '2024-11-15'
    GROUP BY date
),
known AS (
    SELECT DISTINCT ON (date, age_days, publisher_name) date, age_days, revenue_cad
    FROM cutoffs
    JOIN updates USING (date)
    WHERE received_at < date + age_days
    ORDER BY reported_at DESC, update_id DESC
)
SELECT date,
       age_days,
       count(*) FILTER (revenue_cad > 0) AS paid_publishers,
       coalesce(sum(revenue_cad * 0.5), 0) AS known_revenue_cad,
       final_revenue_cad,
       known_revenue_cad / nullif(final_revenue_cad, 0) AS completion
FROM cutoffs
LEFT JOIN known USING (date, age_days)
GROUP BY date, age_days, final_revenue_cad
