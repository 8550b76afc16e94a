SELECT time_s - (time_s % 900 + 900) % 900 AS window_start,
       vid, dir,
       min(time_s) AS first_time,
       first(xway ORDER BY time_s, xway, seg) AS xway,
       first(seg ORDER BY time_s, xway, seg) AS seg,
       avg(spd) AS avg_speed,
       count(*) AS n_reports
FROM position_reports
WHERE COLUMNS(['time_s', 'vid', 'spd', 'xway', 'dir', 'seg']) IS NOT NULL
GROUP BY ALL
