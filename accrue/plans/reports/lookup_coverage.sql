SELECT publisher_name AS name,
       count(age) AS metric_days,
       count(age) FILTER (net_proceeds IS NULL) AS days_without_proceeds,
       count(age) FILTER (cad IS NULL) AS days_without_rate,
       count(*) - count(age) AS orphan_share_days,
       count(general_show_split) > 0 AS has_split
FROM (FROM days FULL JOIN payments USING (publisher_name, date))
LEFT JOIN exchange_rates USING (date)
LEFT JOIN publisher_profile USING (publisher_name)
WHERE date < DATE '2024-11-12'
GROUP BY publisher_name
