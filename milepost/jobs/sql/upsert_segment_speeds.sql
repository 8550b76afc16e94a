WITH averages AS (
    SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start,
           vid,
           min(time_s) AS first_time,
           count(*) AS n_reports,
           (sum(spd) // count(*))::BIGINT AS avg_speed,
           max(batch_no) AS last_batch_no
    FROM position_reports
    WHERE seg = 50 AND COLUMNS(['time_s', 'vid', 'spd']) IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (
           PARTITION BY first_time - (first_time % 36000 + 36000) % 36000
           ORDER BY avg_speed DESC, first_time, vid
       ) = 1 AS is_fastest
FROM averages
