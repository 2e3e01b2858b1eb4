WITH neighbourhoods AS (
    SELECT *, median(tvv) OVER near AS middle, mad(tvv) OVER near AS spread
    FROM points
    WINDOW near AS (
        PARTITION BY publisher_name ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
    )
),
series AS (
    SELECT publisher_name,
           list(date ORDER BY date) AS dates,
           list(
               if(abs(tvv - middle) > greatest(3 * 1.4826 * spread, 0.2 * middle), middle, tvv)
               ORDER BY date
           ) AS v
    FROM neighbourhoods
    GROUP BY publisher_name
),
changes AS (SELECT *, [v[i] - v[i - 1] FOR i IN generate_series(2, len(v))] AS c FROM series),
scales AS (SELECT *, list_median(c) AS drift, list_mad(c) AS noise FROM changes),
shifts AS (
    SELECT *,
           [
               if(
                   i > 7 AND i + 6 <= len(v),
                   list_avg(v[i:i + 6]) - list_avg(v[i - 7:i - 1]) - 7 * drift,
                   0
               )
               FOR i IN generate_series(1, len(v))
           ] AS s
    FROM scales
),
steps AS (
    SELECT *,
           [
               if(
                   abs(s[i]) > greatest(4.1934 * noise, 1e-9)
                   AND abs(s[i]) > list_max([abs(x) FOR x IN s[i - 7:i - 1]]) * (1 + 1e-12)
                   AND abs(s[i]) * (1 + 1e-12) >= list_max([abs(x) FOR x IN s[i + 1:i + 7]]),
                   s[i],
                   NULL
               )
               FOR i IN generate_series(1, len(v))
           ] AS sizes
    FROM shifts
)
SELECT publisher_name,
       dates[i] AS date,
       v[i] AS cleaned_tvv,
       sizes[i] IS NOT NULL AS is_step,
       sizes[i] AS step_size,
       v[i] + coalesce(list_sum(sizes[i + 1:]), 0) AS adjusted_tvv
FROM (SELECT *, generate_subscripts(v, 1) AS i FROM steps)
