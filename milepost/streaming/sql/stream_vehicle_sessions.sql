WITH marked AS (
    SELECT *, time_s - lag(time_s) OVER (PARTITION BY vid ORDER BY time_s) > 300 AS begins
    FROM position_reports
    WHERE COLUMNS(['time_s', 'vid', 'spd']) IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY vid ORDER BY time_s) AS spell FROM marked
)
SELECT vid, min(time_s) AS start_s, max(time_s) AS end_s,
       count(*) AS n_reports, avg(spd) AS avg_speed, max(spd) AS max_speed
FROM numbered
GROUP BY vid, spell
