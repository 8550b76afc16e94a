WITH sightings AS (
    SELECT DISTINCT vid, time_s, lane, xway, seg
    FROM position_reports
    WHERE lane IN (0, 4) AND COLUMNS(['vid', 'time_s', 'xway', 'seg']) IS NOT NULL
)
SELECT entered.vid,
       entered.time_s AS entry_s, entered.xway AS entry_xway, entered.seg AS entry_seg,
       exited.time_s AS exit_s, exited.xway AS exit_xway, exited.seg AS exit_seg,
       exited.time_s - entered.time_s AS duration_s
FROM sightings AS entered
LEFT JOIN sightings AS exited
       ON exited.vid = entered.vid AND exited.lane = 4
      AND exited.time_s - entered.time_s BETWEEN 1 AND 7200
WHERE entered.lane = 0
QUALIFY row_number() OVER (
    PARTITION BY entered.vid, entry_s, entry_xway, entry_seg ORDER BY exit_s, exit_xway, exit_seg
) = 1
