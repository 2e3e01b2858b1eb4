SELECT date, publisher_name, topsnap_views, demo_age_25_to_34, retained AS post_snap_revenue_cad,
       total_time_viewed, mature_audience, general_show_split, net_proceeds,
       net_proceeds * cad AS net_proceeds_cad
FROM days
LEFT JOIN payments USING (publisher_name, date)
LEFT JOIN exchange_rates USING (date)
LEFT JOIN publisher_profile USING (publisher_name)
WHERE has_audience
