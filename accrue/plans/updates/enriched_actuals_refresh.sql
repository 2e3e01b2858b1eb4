WITH current_days AS (
    FROM days ANTI JOIN last_updates USING (publisher_name, date)
    UNION ALL BY NAME
    FROM last_updates
),
current_payments AS (
    FROM payments ANTI JOIN last_payment_updates USING (publisher_name, date)
    UNION ALL BY NAME
    FROM last_payment_updates
)
SELECT date,
       publisher_name,
       topsnap_views,
       revenue_cad * 0.5 AS post_snap_revenue_cad,
       net_proceeds,
       net_proceeds * cad AS net_proceeds_cad,
       d.update_id IS NOT NULL OR p.update_id IS NOT NULL AS is_refreshed
FROM current_days d
LEFT JOIN current_payments p USING (publisher_name, date)
LEFT JOIN exchange_rates USING (date)
WHERE topsnap_views > 0 AND demo_age_25_to_34 > 0
