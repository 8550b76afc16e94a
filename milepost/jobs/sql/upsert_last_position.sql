SELECT vid, time_s, xway, dir, seg, spd,
       min(time_s) OVER (PARTITION BY vid) AS first_time,
       count(*) OVER (PARTITION BY vid) AS n_reports
FROM position_reports
WHERE COLUMNS(['vid', 'time_s', 'xway', 'dir', 'seg']) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vid
    ORDER BY time_s DESC, received_s DESC, xway DESC, dir DESC, seg DESC, spd DESC NULLS LAST
) = 1
