-- Relations that every job's statement may use. `age` counts the days before the run date.
WITH days AS (
    SELECT *,
           DATE '2024-11-15' - date AS age,
           revenue_cad * 0.5 AS retained,
           retained / nullif(topsnap_views, 0) * 10000 AS tvv,
           coalesce(topsnap_views > 0 AND demo_age_25_to_34 > 0, false) AS has_audience,
           demo_age_25_to_34::HUGEINT + demo_age_35_plus AS adults,
           adults + demo_age_18_to_17 + demo_age_18_to_24 + demo_age_unknown AS viewers,
           sign(adults) * sign(viewers)
               * ((20000 * abs(adults) + abs(viewers)) // nullif(2 * abs(viewers), 0))
               / 1e4 AS mature_audience
    FROM (SELECT DISTINCT * FROM daily_metrics)
),
points AS (
    SELECT publisher_name, date, age, tvv
    FROM days
    WHERE age > 3 AND topsnap_views > 0 AND revenue_cad > 0
),
model_points AS (
    FROM points
    WHERE age <= 123
    QUALIFY max(date) OVER (PARTITION BY publisher_name) - date < 90
),
gapless_points AS (
    SELECT grid.publisher_name,
           grid.date,
           coalesce(
               a.tvv + (b.tvv - a.tvv) * (grid.date - a.date) / nullif(b.date - a.date, 0), a.tvv
           ) AS tvv,
           greatest(b.date - a.date - 1, 0)::INTEGER AS gap_days
    FROM (
        SELECT publisher_name,
               unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM points
        GROUP BY publisher_name
    ) grid
    ASOF JOIN points a ON a.publisher_name = grid.publisher_name AND a.date <= grid.date
    ASOF JOIN points b ON b.publisher_name = grid.publisher_name AND b.date >= grid.date
),
usable AS (FROM days WHERE has_audience AND revenue_cad > 0),
payments AS (SELECT DISTINCT date, page_name AS publisher_name, net_proceeds FROM revenue_share),
updates AS (
    SELECT DISTINCT * FROM metric_updates WHERE date IS NOT NULL AND publisher_name IS NOT NULL
),
last_updates AS (
    SELECT DISTINCT ON (publisher_name, date) *
    FROM updates
    ORDER BY reported_at DESC, update_id DESC
),
last_payment_updates AS (
    SELECT DISTINCT ON (page_name, date) date, page_name AS publisher_name, net_proceeds, update_id
    FROM share_updates
    WHERE date IS NOT NULL AND page_name IS NOT NULL
    ORDER BY reported_at DESC, update_id DESC
)
