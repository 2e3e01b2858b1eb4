SELECT DISTINCT *, NULL::BIGINT AS update_id, 'kept' AS change
FROM daily_metrics
ANTI JOIN last_updates USING (publisher_name, date)
UNION ALL BY NAME
SELECT u.* EXCLUDE (reported_at, received_at), if(age IS NULL, 'inserted', 'updated') AS change
FROM last_updates u
LEFT JOIN days USING (publisher_name, date)
