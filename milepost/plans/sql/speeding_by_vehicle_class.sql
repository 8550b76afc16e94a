WITH speeds AS (
    SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start, vid, avg(spd) AS speed
    FROM position_reports
    WHERE dir = 0 AND seg BETWEEN 40 AND 60 AND COLUMNS(['time_s', 'vid', 'spd']) IS NOT NULL
    GROUP BY ALL
),
classes AS (SELECT vid, nullif(lower(trim(vehicle_class, ' ')), '') AS declared FROM vehicles)
SELECT coalesce(declared, 'unknown') AS vehicle_class,
       count(DISTINCT vid) AS n_vehicles,
       count(*) AS n_vehicle_hours,
       count(*) FILTER (speed > 60) AS n_speeding,
       count(DISTINCT vid) FILTER (speed > 60) AS n_speeders,
       avg(speed) AS avg_speed
FROM speeds LEFT JOIN classes USING (vid)
GROUP BY ALL
