WITH kept AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM position_reports
    WHERE lane = 4 AND time_s IS NOT NULL AND xway IS NOT NULL
)
SELECT min(time_s) AS first_time, xway, lane, count(*) AS n_reports
FROM kept
GROUP BY window_start, xway, lane
