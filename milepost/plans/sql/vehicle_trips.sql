WITH sightings AS (
    SELECT DISTINCT vid, time_s, xway, dir, seg, lane
    FROM position_reports
    WHERE COLUMNS(['vid', 'time_s', 'xway', 'dir', 'seg', 'lane']) IS NOT NULL
),
marked AS (
    SELECT *,
           row_number() OVER track AS step,
           lane = 0 OR coalesce(time_s - lag(time_s) OVER track > 120, true) AS begins
    FROM sightings
    WINDOW track AS (PARTITION BY vid ORDER BY time_s, xway, dir, seg, lane)
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY vid ORDER BY step) AS trip_no FROM marked
)
SELECT vid, trip_no,
       min(time_s) AS start_s, arg_min(xway, step) AS start_xway, arg_min(seg, step) AS start_seg,
       max(time_s) AS end_s, arg_max(xway, step) AS end_xway, arg_max(seg, step) AS end_seg,
       count(*) AS n_reports,
       arg_min(lane, step) = 0 AND arg_max(lane, step) = 4 AS is_complete
FROM numbered
GROUP BY ALL
