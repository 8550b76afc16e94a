WITH kept AS (
    SELECT *,
           time_s - (time_s % 36000 + 36000) % 36000 AS period_start,
           time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM position_reports
    WHERE COLUMNS(['time_s', 'xway', 'lane']) IS NOT NULL
)
SELECT CASE WHEN lane IS NOT NULL THEN 'lane'
            WHEN xway IS NOT NULL THEN 'xway'
            WHEN window_start IS NOT NULL THEN 'hour'
            WHEN period_start IS NOT NULL THEN 'period'
            ELSE 'total' END AS grain,
       period_start, window_start, xway, lane,
       min(time_s) AS first_time,
       count(*) AS n_reports,
       avg(spd) AS avg_speed
FROM kept
GROUP BY ROLLUP (period_start, window_start, xway, lane)
HAVING count(*) > 0
