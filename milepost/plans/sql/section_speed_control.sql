WITH sightings AS (
    SELECT DISTINCT time_s, vid, xway, seg, pos
    FROM position_reports
    WHERE dir = 0 AND seg IN (45, 55) AND pos BETWEEN 0 AND 527999
      AND COLUMNS(['time_s', 'vid', 'xway']) IS NOT NULL
),
pairs AS (
    SELECT vid, xway, seg,
           lead(seg) OVER track AS next_seg,
           time_s AS start_s,
           lead(time_s) OVER track AS end_s,
           lead(pos) OVER track - pos AS distance_ft
    FROM sightings
    WINDOW track AS (PARTITION BY vid, xway ORDER BY time_s, seg, pos)
)
SELECT vid, xway, start_s, end_s, distance_ft,
       distance_ft / (end_s - start_s) * 3600 / 5280 AS measured_speed,
       distance_ft > 88 * (end_s - start_s) AS speeding
FROM pairs
WHERE seg = 45 AND next_seg = 55 AND end_s - start_s BETWEEN 1 AND 3600 AND distance_ft > 0
