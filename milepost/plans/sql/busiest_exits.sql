WITH exits AS (
    SELECT time_s - (time_s % 86400 + 86400) % 86400 AS day_start,
           xway, dir, seg,
           count(DISTINCT (vid, time_s - (time_s % 3600 + 3600) % 3600)) AS n_uses
    FROM position_reports
    WHERE lane = 4 AND COLUMNS(['time_s', 'vid', 'xway', 'dir', 'seg']) IS NOT NULL
    GROUP BY ALL
)
SELECT day_start, xway,
       row_number() OVER (PARTITION BY day_start, xway ORDER BY n_uses DESC, seg, dir) AS place,
       dir, seg, n_uses,
       n_uses / sum(n_uses) OVER (PARTITION BY day_start, xway) AS use_share
FROM exits
QUALIFY place <= 5
