WITH orphans AS (
    SELECT publisher_name AS page_name,
           count(*) AS days,
           min(date) AS first_date,
           max(date) AS last_date,
           coalesce(sum(net_proceeds), 0) AS net_proceeds
    FROM payments
    WHERE publisher_name NOT IN (SELECT publisher_name FROM daily_metrics)
    GROUP BY publisher_name
)
SELECT orphans.*,
       count(publisher_name) AS candidates,
       if(candidates = 1, any_value(publisher_name), NULL) AS suggested_publisher
FROM orphans
LEFT JOIN (SELECT DISTINCT publisher_name FROM daily_metrics)
       ON regexp_extract_all(lower(publisher_name), '[^\s\pZ]+')
        = regexp_extract_all(lower(page_name), '[^\s\pZ]+')
GROUP BY page_name, days, first_date, last_date, net_proceeds
