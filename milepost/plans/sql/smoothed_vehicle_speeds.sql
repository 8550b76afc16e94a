WITH tracks AS (
    SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start,
           vid,
           list(spd ORDER BY time_s, spd) AS speeds
    FROM position_reports
    WHERE COLUMNS(['time_s', 'vid', 'spd']) IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, vid,
       len(speeds) AS n_reports,
       list_reduce(speeds::DOUBLE[], lambda so_far, spd: 0.75 * so_far + 0.25 * spd)
           AS smoothed_speed,
       greatest(0, list_max([pair[1] - pair[2] FOR pair IN list_zip(speeds, speeds[2:])]))
           AS max_drop
FROM tracks
