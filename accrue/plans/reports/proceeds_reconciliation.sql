SELECT publisher_name,
       date_trunc('month', date)::DATE AS month,
       count(*) AS days,
       sum(retained) AS retained_cad,
       sum(net_proceeds * cad) AS paid_cad,
       paid_cad / retained_cad AS implied_split,
       general_show_split,
       retained_cad * general_show_split AS expected_cad,
       avg(abs(retained * general_show_split - net_proceeds * cad)) AS daily_mae
FROM days
JOIN payments USING (publisher_name, date)
JOIN exchange_rates USING (date)
LEFT JOIN publisher_profile USING (publisher_name)
WHERE age > 3 AND revenue_cad > 0 AND net_proceeds * cad IS NOT NULL
GROUP BY publisher_name, month, general_show_split
