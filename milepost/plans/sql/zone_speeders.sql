SELECT zone_id,
       time_s - (time_s % window_seconds + window_seconds) % window_seconds AS window_start,
       vid,
       min(time_s) AS first_time,
       first(xway ORDER BY time_s, xway) AS xway,
       avg(spd) AS avg_speed,
       count(*) AS n_reports
FROM position_reports JOIN speed_zones ON seg BETWEEN start_segment AND end_segment
WHERE window_seconds > 0 AND dir = 0 AND COLUMNS(['time_s', 'vid', 'spd', 'xway']) IS NOT NULL
GROUP BY zone_id, window_start, vid, speed_limit
HAVING avg(spd) > speed_limit
