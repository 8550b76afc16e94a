WITH exits AS (
    SELECT DISTINCT time_s, vid, spd, xway, dir, seg, pos
    FROM position_reports
    WHERE lane = 4 AND time_s IS NOT NULL AND xway IS NOT NULL
)
SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start,
       xway, min(time_s) AS first_time, count(*) AS n_reports
FROM exits
GROUP BY ALL
