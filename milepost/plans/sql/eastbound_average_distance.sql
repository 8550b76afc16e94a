WITH distances AS (
    SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start,
           xway, vid,
           max(pos) - min(pos) AS feet
    FROM position_reports
    WHERE dir = 0 AND pos BETWEEN 0 AND 527999 AND COLUMNS(['time_s', 'vid', 'xway']) IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, xway,
       count(*) AS n_vehicles,
       sum(feet) / 5280 AS total_miles,
       avg(feet) / 5280 AS avg_miles,
       max(feet) / 5280 AS max_miles
FROM distances
GROUP BY ALL
