WITH sightings AS (
    SELECT DISTINCT vid, time_s, lane, xway, seg
    FROM position_reports
    WHERE lane IN (0, 4) AND COLUMNS(['vid', 'time_s', 'xway', 'seg']) IS NOT NULL
),
pairs AS (
    SELECT vid, lane, xway AS entry_xway, seg AS entry_seg,
           lead(lane) OVER track AS next_lane,
           lead(xway) OVER track AS exit_xway,
           lead(seg) OVER track AS exit_seg,
           lead(time_s) OVER track - time_s AS duration_s
    FROM sightings
    WINDOW track AS (PARTITION BY vid ORDER BY time_s, lane, xway, seg)
)
SELECT entry_xway, entry_seg, exit_xway, exit_seg,
       count(*) AS n_journeys,
       count(DISTINCT vid) AS n_vehicles,
       min(duration_s) AS min_duration_s,
       avg(duration_s) AS avg_duration_s
FROM pairs
WHERE lane = 0 AND next_lane = 4 AND duration_s BETWEEN 1 AND 7200
GROUP BY ALL
