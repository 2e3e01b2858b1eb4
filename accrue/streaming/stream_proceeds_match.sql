SELECT * EXCLUDE (net_proceeds, cad), net_proceeds * cad AS net_proceeds_cad
FROM (
    SELECT publisher_name,
           date,
           CASE WHEN m.update_id IS NULL THEN 'proceeds_only'
                WHEN p.update_id IS NULL THEN 'metrics_only'
                ELSE 'matched' END AS status,
           m.update_id AS metric_update_id,
           p.update_id AS share_update_id,
           revenue_cad * 0.5 AS post_snap_revenue_cad,
           net_proceeds
    FROM last_updates m
    FULL JOIN last_payment_updates p USING (publisher_name, date)
)
LEFT JOIN exchange_rates USING (date)
