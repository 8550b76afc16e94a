SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start,
       xway,
       count(*) AS n_reports,
       count(DISTINCT vid) AS n_vehicles,
       count(*) FILTER (lane = 4) AS n_exit_reports,
       count(DISTINCT vid) FILTER (lane = 4) AS n_exit_vehicles
FROM position_reports
WHERE time_s IS NOT NULL AND xway IS NOT NULL
GROUP BY ALL
