WITH averages AS (
    SELECT time_s - (time_s % 36000 + 36000) % 36000 AS window_start,
           time_s - (time_s % 3600 + 3600) % 3600 AS hour,
           seg, vid,
           first(xway ORDER BY time_s, xway) AS winner_xway,
           min(time_s) AS first_time,
           (sum(spd) // count(*))::BIGINT AS max_avg_speed
    FROM position_reports
    WHERE COLUMNS(['time_s', 'vid', 'spd', 'xway', 'seg']) IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (hour), count(*) OVER (PARTITION BY window_start, seg) AS n_groups
FROM averages
QUALIFY row_number() OVER (
    PARTITION BY window_start, seg ORDER BY max_avg_speed DESC, first_time, vid
) = 1
