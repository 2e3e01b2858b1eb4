SELECT *, reason IN ('lagged', 'grace', 'unpaid') AS use_estimate
FROM (
    SELECT publisher_name,
           date,
           retained AS actual_ps_revenue_cad,
           CASE WHEN age <= 3 THEN 'lagged'
                WHEN retained IS NULL THEN 'missing'
                WHEN retained > 0 THEN 'settled'
                WHEN age <= 7 THEN 'grace'
                WHEN publisher_name IN (FROM excluded_publishers) THEN 'excluded'
                ELSE 'unpaid' END AS reason
    FROM days
    WHERE has_audience
)
