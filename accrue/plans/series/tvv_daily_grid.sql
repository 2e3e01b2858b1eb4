WITH grid AS (
    SELECT publisher_name,
           unnest(
               generate_series(greatest(min(date), max(date) - 89), max(date), INTERVAL 1 DAY)
           )::DATE AS date
    FROM points
    WHERE age <= 123
    GROUP BY publisher_name
)
SELECT publisher_name,
       date,
       row_number() OVER (PARTITION BY publisher_name ORDER BY date)::INTEGER AS position,
       CASE WHEN points.age IS NOT NULL THEN 'point'
            WHEN days.age IS NOT NULL THEN 'masked'
            ELSE 'absent' END AS status,
       points.tvv
FROM grid
LEFT JOIN days USING (publisher_name, date)
LEFT JOIN points USING (publisher_name, date)
