WITH kept AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM position_reports
    WHERE seg = 50 AND COLUMNS(['time_s', 'vid', 'spd', 'xway']) IS NOT NULL
)
SELECT vid,
       first(xway ORDER BY time_s, xway) AS xway,
       (sum(spd) // count(*))::BIGINT AS avg_speed
FROM kept
GROUP BY window_start, vid
