WITH kept AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND time_s IS NOT NULL AND vid IS NOT NULL
),
steps AS (
    SELECT *, lag(lane) OVER (PARTITION BY vid, window_start ORDER BY time_s, lane) AS from_lane
    FROM kept
)
SELECT window_start, vid,
       count(*) FILTER (lane != from_lane) AS n_lane_changes,
       last(lane ORDER BY time_s, lane) AS last_lane
FROM steps
GROUP BY window_start, vid
