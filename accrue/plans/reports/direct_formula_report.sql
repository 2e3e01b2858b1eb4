WITH rated AS (
    SELECT d.*,
           p.tvv AS predicted_tvv,
           d.age <= 3 OR (
               retained <= 0 AND NOT (d.age > 7 AND d.publisher_name IN (FROM excluded_publishers))
           ) AS is_estimated
    FROM days d
    ASOF LEFT JOIN points p ON p.publisher_name = d.publisher_name AND p.date < d.date
    WHERE has_audience AND d.age > 0
)
SELECT publisher_name,
       date,
       topsnap_views,
       predicted_tvv,
       retained AS actual_ps_revenue_cad,
       predicted_tvv / 10000 * topsnap_views AS predicted_revenue_cad,
       if(is_estimated, predicted_revenue_cad, retained) AS estimated_revenue_cad,
       net_proceeds * cad AS actual_np_cad,
       predicted_revenue_cad * general_show_split AS predicted_np_cad,
       if(is_estimated, predicted_np_cad, actual_np_cad) AS estimated_net_proceeds_cad
FROM rated
LEFT JOIN payments USING (publisher_name, date)
LEFT JOIN exchange_rates USING (date)
LEFT JOIN publisher_profile USING (publisher_name)
