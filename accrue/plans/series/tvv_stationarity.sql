WITH both_series AS (
    SELECT publisher_name, date, 'level' AS kind, tvv AS x FROM points
    UNION ALL
    SELECT publisher_name, date, 'diff',
           tvv - lag(tvv) OVER (PARTITION BY publisher_name ORDER BY date)
    FROM points
),
centred AS (
    SELECT *,
           row_number() OVER (series ORDER BY date) AS t,
           x - avg(x) OVER series AS e,
           floor(3 * sqrt(count(*) OVER series) / 13) AS lags
    FROM both_series
    WHERE x IS NOT NULL
    WINDOW series AS (PARTITION BY publisher_name, kind)
),
excursions AS (
    SELECT publisher_name, kind, count(*) AS n, min(x) < max(x) AS moves, sum(s * s) AS excursion
    FROM (SELECT *, sum(e) OVER (PARTITION BY publisher_name, kind ORDER BY t) AS s FROM centred)
    GROUP BY publisher_name, kind
),
spreads AS (
    SELECT publisher_name, kind, sum(a.e * b.e * (1 - abs(a.t - b.t) / (a.lags + 1))) AS spread
    FROM centred a
    JOIN centred b USING (publisher_name, kind)
    WHERE abs(a.t - b.t) <= a.lags
    GROUP BY publisher_name, kind
),
tests AS (
    SELECT publisher_name, kind, n,
           if(n >= 10 AND moves, excursion / nullif(n * spread, 0), NULL) AS kpss
    FROM excursions
    JOIN spreads USING (publisher_name, kind)
)
SELECT publisher_name,
       max(n) AS points,
       max(kpss) FILTER (kind = 'level') AS kpss_level,
       max(kpss) FILTER (kind = 'diff') AS kpss_diff,
       if(kpss_level > 0.463, if(kpss_diff > 0.463, 2, 1), 0) AS d
FROM tests
GROUP BY publisher_name
