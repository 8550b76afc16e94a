WITH speeds AS (
    SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start, vid, avg(spd) AS speed
    FROM position_reports
    WHERE dir = 0 AND seg BETWEEN 40 AND 60 AND COLUMNS(['time_s', 'vid', 'spd']) IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY vid ORDER BY window_start)
           - row_number() OVER (PARTITION BY vid, speed > 60 ORDER BY window_start) AS run
    FROM speeds
),
measured AS (SELECT *, count(*) OVER (PARTITION BY vid, speed > 60, run) AS streak FROM runs)
SELECT vid,
       count(*) AS n_hours_seen,
       count(*) FILTER (speed > 60) AS n_hours_speeding,
       min(window_start) FILTER (speed > 60) AS first_window,
       max(window_start) FILTER (speed > 60) AS last_window,
       max(speed) AS max_avg_speed,
       max(streak) FILTER (speed > 60) AS longest_streak
FROM measured
GROUP BY vid
HAVING n_hours_speeding >= 2
