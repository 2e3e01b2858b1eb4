SELECT publisher_name,
       date,
       update_id,
       topsnap_views,
       (revenue_cad > 0) IS NOT TRUE AS is_estimated,
       CASE WHEN NOT is_estimated THEN revenue_cad * 0.5
            WHEN topsnap_views > 0 THEN per_view * topsnap_views END AS estimated_revenue_cad,
       estimated_revenue_cad * general_show_split AS estimated_net_proceeds_cad
FROM last_updates
LEFT JOIN (
    SELECT publisher_name, arg_max(tvv, date) / 10000 AS per_view
    FROM points
    GROUP BY publisher_name
) USING (publisher_name)
LEFT JOIN publisher_profile USING (publisher_name)
