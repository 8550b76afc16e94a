SELECT time_s, vid, spd, xway, dir, seg
FROM position_reports
WHERE COLUMNS(['time_s', 'vid', 'spd', 'xway', 'dir', 'seg']) IS NOT NULL
