WITH kept AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM position_reports
    WHERE seg = 50 AND COLUMNS(['time_s', 'vid', 'spd', 'xway']) IS NOT NULL
),
closed AS (
    SELECT * FROM kept
    WHERE time_s - (time_s % 3600 + 3600) % 3600 + 3600 <= (SELECT max(time_s) FROM kept)
)
SELECT window_start, vid,
       first(xway ORDER BY time_s, xway) AS xway,
       (sum(spd) // count(*))::BIGINT AS avg_speed
FROM closed
GROUP BY window_start, vid
