WITH kept AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM position_reports
    WHERE seg = 50 AND COLUMNS(['time_s', 'vid', 'spd', 'xway']) IS NOT NULL
)
SELECT window_start,
       min(time_s) AS first_time,
       vid,
       first(xway ORDER BY time_s, xway, seg) AS xway,
       (sum(spd) // count(*))::BIGINT AS avg_speed,
       first(seg ORDER BY time_s, xway, seg) AS seg,
       count(*) AS n_reports
FROM kept
GROUP BY window_start, vid
