SELECT incident_id,
       count(*) FILTER (time_s < start_s) AS n_before,
       count(*) FILTER (time_s >= start_s) AS n_during,
       avg(spd) FILTER (time_s < start_s) AS speed_before,
       avg(spd) FILTER (time_s >= start_s) AS speed_during,
       count(DISTINCT vid) FILTER (time_s >= start_s) AS n_vehicles
FROM incident_log AS i
LEFT JOIN position_reports AS r
       ON r.xway = i.xway AND r.dir = i.dir AND abs(r.seg - i.seg) <= 2
      AND spd BETWEEN 0 AND 100 AND time_s >= start_s - 1800 AND time_s < end_s
WHERE i.xway IS NOT NULL AND i.dir IS NOT NULL AND i.seg IS NOT NULL AND end_s > start_s
GROUP BY incident_id
