SELECT vid,
       count(*) AS n_reports,
       count(*) FILTER (time_s > received_s) AS n_ahead,
       greatest(max(time_s - received_s), 0) AS max_lead_s,
       count(*) FILTER (time_s < 0) AS n_reset
FROM position_reports
WHERE vid IS NOT NULL AND time_s IS NOT NULL
GROUP BY vid
HAVING n_ahead > 0 OR n_reset > 0
