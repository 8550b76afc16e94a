WITH windowed AS (
    SELECT *, time_s - (time_s % 300 + 300) % 300 - unnest([0, 300, 600]) AS window_start
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100
      AND COLUMNS(['time_s', 'xway', 'dir', 'seg']) IS NOT NULL
)
SELECT window_start, xway, dir, seg,
       count(*) AS n_reports, avg(spd) AS avg_speed, min(spd) AS min_speed
FROM windowed
GROUP BY ALL
