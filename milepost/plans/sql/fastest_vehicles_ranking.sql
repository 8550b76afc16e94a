WITH averages AS (
    SELECT time_s - (time_s % 36000 + 36000) % 36000 AS window_start,
           time_s - (time_s % 3600 + 3600) % 3600 AS hour,
           xway, vid,
           (sum(spd) // count(*))::BIGINT AS avg_speed,
           min(time_s) AS first_time,
           count(*) AS n_reports
    FROM position_reports
    WHERE spd BETWEEN 0 AND 100 AND COLUMNS(['time_s', 'vid', 'xway']) IS NOT NULL
    GROUP BY ALL
),
best_hours AS (
    SELECT * FROM averages
    QUALIFY row_number() OVER (
        PARTITION BY window_start, xway, vid ORDER BY avg_speed DESC, first_time
    ) = 1
)
SELECT window_start, xway,
       row_number() OVER (PARTITION BY window_start, xway ORDER BY avg_speed DESC, first_time, vid)
           AS place,
       vid, avg_speed, first_time, n_reports
FROM best_hours
QUALIFY place <= 10
