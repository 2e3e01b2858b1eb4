WITH trends AS (
    SELECT *,
           if(count(*) OVER around = 91, avg(tvv) OVER around, NULL) AS trend,
           count(*) OVER (PARTITION BY publisher_name) >= 182 AS is_seasonal,
           (DATE '2024-11-15' - date) % 91 AS phase
    FROM gapless_points
    WINDOW around AS (
        PARTITION BY publisher_name ORDER BY date ROWS BETWEEN 45 PRECEDING AND 45 FOLLOWING
    )
),
effects AS (
    SELECT publisher_name,
           phase,
           avg(tvv - trend) - avg(avg(tvv - trend)) OVER (PARTITION BY publisher_name) AS effect
    FROM trends
    GROUP BY publisher_name, phase
)
SELECT publisher_name, date, tvv, trend, is_seasonal,
       if(is_seasonal, tvv - effect, tvv) AS adjusted_tvv
FROM trends
JOIN effects USING (publisher_name, phase)
