SELECT time_s, vid, spd, xway, lane, dir, seg, pos,
       min(received_s) AS first_received_s,
       max(received_s) AS last_received_s,
       count(*) AS n_copies
FROM position_reports
GROUP BY ALL
