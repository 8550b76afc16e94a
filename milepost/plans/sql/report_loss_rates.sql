WITH waits AS (
    SELECT xway, time_s, lane,
           (time_s % 30 + 30) % 30 AS beat,
           lag(lane) OVER rhythm AS lane_before,
           (time_s - lag(time_s) OVER rhythm) // 30 - 1 AS n_lost
    FROM position_reports
    WHERE COLUMNS(['vid', 'xway', 'time_s']) IS NOT NULL
    WINDOW rhythm AS (PARTITION BY vid, beat ORDER BY time_s, xway, lane NULLS FIRST)
)
SELECT time_s - (time_s % 86400 + 86400) % 86400 AS day_start,
       xway,
       sum(n_lost + 1)::BIGINT AS n_due,
       count(*) AS n_arrived,
       count(*) FILTER (WHERE n_lost >= 4) AS n_outages,
       sum(if(n_lost >= 4, n_lost, 0))::BIGINT AS n_lost_in_outages,
       1 - n_arrived / n_due AS loss_rate
FROM waits
WHERE n_lost >= 0 AND lane_before IS DISTINCT FROM 4 AND lane IS DISTINCT FROM 0
GROUP BY day_start, xway
