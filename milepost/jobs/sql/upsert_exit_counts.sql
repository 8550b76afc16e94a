SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start,
       xway,
       min(time_s) AS first_time,
       count(*) AS n_reports,
       min(batch_no) AS first_batch_no,
       max(batch_no) AS last_batch_no,
       count(DISTINCT batch_no) - 1 AS n_revisions
FROM position_reports
WHERE lane = 4 AND time_s IS NOT NULL AND xway IS NOT NULL
GROUP BY ALL
