WITH averages AS (
    SELECT time_s - (time_s % 36000 + 36000) % 36000 AS window_start,
           time_s - (time_s % 3600 + 3600) % 3600 AS hour,
           vid,
           min(time_s) AS since,
           (sum(spd) // count(*))::BIGINT AS speed
    FROM position_reports
    WHERE seg = 50 AND COLUMNS(['time_s', 'vid', 'spd']) IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT *, coalesce(speed > max(speed) OVER earlier, true) AS is_record
    FROM averages
    WINDOW earlier AS (
        PARTITION BY window_start ORDER BY since, vid
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT window_start,
       count(*) AS n_groups,
       list(vid ORDER BY since, vid) FILTER (is_record) AS record_vids,
       list(speed ORDER BY since, vid) FILTER (is_record) AS record_speeds
FROM judged
GROUP BY window_start
