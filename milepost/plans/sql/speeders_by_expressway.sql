WITH speeds AS (
    SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start,
           xway, dir, vid,
           avg(spd) > 60 AS speeding
    FROM position_reports
    WHERE dir IN (0, 1) AND seg BETWEEN 40 AND 60
      AND COLUMNS(['time_s', 'vid', 'spd', 'xway']) IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, xway, dir,
       count(*) AS n_vehicles,
       count(*) FILTER (speeding) AS n_speeders,
       coalesce(list(vid ORDER BY vid) FILTER (speeding), []) AS vids
FROM speeds
GROUP BY ALL
