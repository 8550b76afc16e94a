WITH counts AS (
    SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start, xway, count(*) AS n
    FROM position_reports
    WHERE lane = 4 AND time_s IS NOT NULL AND xway IS NOT NULL
    GROUP BY ALL
),
cells AS (
    SELECT window_start, unnest((SELECT list(DISTINCT xway) FROM counts)) AS xway
    FROM (SELECT DISTINCT window_start FROM counts)
),
series AS (
    SELECT window_start, xway, coalesce(n, 0) AS n_reports
    FROM cells LEFT JOIN counts USING (window_start, xway)
)
SELECT *,
       (SELECT sum(n_reports)::BIGINT FROM series AS other
        WHERE other.xway = series.xway
          AND series.window_start - other.window_start BETWEEN 0 AND 7200) AS trailing_3h,
       (SELECT n_reports FROM series AS other
        WHERE other.xway = series.xway
          AND series.window_start - other.window_start = 86400) AS previous_day,
       row_number() OVER (
           PARTITION BY xway, window_start - (window_start % 86400 + 86400) % 86400
           ORDER BY n_reports DESC, window_start
       ) = 1 AS is_daily_peak
FROM series
