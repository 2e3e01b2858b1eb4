WITH series AS (
    SELECT publisher_name,
           count(*) AS n,
           list({'level': tvv, 'squares': 0::DOUBLE} ORDER BY date) AS observations,
           unnest(generate_series(1, 20)) / 20 AS alpha
    FROM points
    GROUP BY publisher_name
),
runs AS (
    SELECT *,
           list_reduce(
               observations,
               lambda s, x: {
                   'level': s.level + alpha * (x.level - s.level),
                   'squares': s.squares + (x.level - s.level) ^ 2
               }
           ) AS run
    FROM series
)
SELECT DISTINCT ON (publisher_name)
       publisher_name,
       n AS points,
       alpha,
       sqrt(run.squares / nullif(n - 1, 0)) AS one_step_rmse,
       run.level AS forecast_tvv
FROM runs
QUALIFY run.squares <= min(run.squares) OVER (PARTITION BY publisher_name) + 1e-9
ORDER BY alpha DESC
