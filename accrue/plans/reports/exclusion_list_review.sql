WITH records AS (
    SELECT publisher_name,
           count(*) FILTER (topsnap_views > 0 AND revenue_cad > 0) AS paid_days,
           count(*) FILTER (topsnap_views > 0 AND revenue_cad <= 0) AS unpaid_days
    FROM days
    WHERE age BETWEEN 4 AND 63
    GROUP BY publisher_name
)
SELECT publisher_name, 'add' AS advice, paid_days, unpaid_days
FROM records ANTI JOIN excluded_publishers USING (publisher_name)
WHERE paid_days = 0 AND unpaid_days > 7
UNION
SELECT publisher_name, 'remove', paid_days, unpaid_days
FROM records SEMI JOIN excluded_publishers USING (publisher_name)
WHERE paid_days > unpaid_days
UNION
SELECT publisher_name, 'check_name', 0, 0
FROM excluded_publishers ANTI JOIN records USING (publisher_name)
