WITH standing AS (
    SELECT DISTINCT vid, xway, dir, pos, time_s
    FROM position_reports
    WHERE spd = 0 AND lane BETWEEN 1 AND 3
      AND COLUMNS(['time_s', 'vid', 'xway', 'dir', 'pos']) IS NOT NULL
),
marked AS (
    SELECT *, time_s - lag(time_s) OVER spot > 60 AS begins
    FROM standing
    WINDOW spot AS (PARTITION BY vid, xway, dir, pos ORDER BY time_s)
),
numbered AS (
    SELECT *,
           count(*) FILTER (begins) OVER (PARTITION BY vid, xway, dir, pos ORDER BY time_s) AS spell
    FROM marked
)
SELECT vid, xway, dir, pos,
       min(time_s) AS start_s,
       list(time_s ORDER BY time_s)[4] AS alert_s,
       max(time_s) AS end_s,
       count(*) AS n_reports
FROM numbered
GROUP BY vid, xway, dir, pos, spell
HAVING count(*) >= 4
