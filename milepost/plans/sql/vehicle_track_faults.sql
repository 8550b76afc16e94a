WITH sightings AS (
    SELECT DISTINCT vid, xway, time_s, pos, dir
    FROM position_reports
    WHERE pos BETWEEN 0 AND 527999 AND COLUMNS(['vid', 'xway', 'time_s', 'dir']) IS NOT NULL
),
pairs AS (
    SELECT *,
           lead(time_s) OVER track - time_s AS elapsed,
           lead(pos) OVER track - pos AS feet,
           lead(dir) OVER track AS next_dir
    FROM sightings
    WINDOW track AS (PARTITION BY vid, xway ORDER BY time_s, pos, dir)
),
moves AS (
    SELECT *,
           CASE WHEN abs(feet) > 220 * elapsed THEN 'jump'
                WHEN dir = 0 AND next_dir = 0 AND feet < 0 THEN 'backward'
                WHEN dir = 1 AND next_dir = 1 AND feet > 0 THEN 'backward' END AS fault
    FROM pairs
    WHERE elapsed <= 60
)
SELECT vid,
       count(*) AS n_moves,
       count(*) FILTER (fault = 'jump') AS n_jumps,
       count(*) FILTER (fault = 'backward') AS n_backward,
       min(time_s) FILTER (fault IS NOT NULL) AS first_fault_s
FROM moves
GROUP BY vid
HAVING count(fault) > 0
