WITH kept AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM position_reports
    WHERE dir = 0 AND seg BETWEEN 40 AND 60
      AND COLUMNS(['time_s', 'vid', 'spd', 'xway']) IS NOT NULL
)
SELECT window_start, vid,
       min(time_s) AS first_time,
       first(xway ORDER BY time_s, xway, seg) AS xway,
       first(seg ORDER BY time_s, xway, seg) AS seg
FROM kept
GROUP BY window_start, vid
