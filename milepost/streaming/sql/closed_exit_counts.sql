WITH kept AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM position_reports
    WHERE lane = 4 AND time_s IS NOT NULL AND xway IS NOT NULL
),
closed AS (
    SELECT * FROM kept
    WHERE time_s - (time_s % 3600 + 3600) % 3600 + 3600 <= (SELECT max(time_s) FROM kept)
)
SELECT window_start, min(time_s) AS first_time, xway, lane, count(*) AS n_reports
FROM closed
GROUP BY ALL
