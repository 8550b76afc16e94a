WITH speeds AS (
    SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start, vid, avg(spd) AS speed
    FROM position_reports
    WHERE dir = 0 AND seg BETWEEN 40 AND 60 AND COLUMNS(['time_s', 'vid', 'spd']) IS NOT NULL
    GROUP BY ALL
),
limits AS (SELECT unnest(range(40, 101, 5)) AS speed_limit)
SELECT speed_limit,
       count(speed) AS n_speeding,
       count(DISTINCT vid) AS n_speeders,
       count(DISTINCT window_start) AS n_windows,
       count(speed) / (SELECT nullif(count(*), 0) FROM speeds) AS speeding_share
FROM limits LEFT JOIN speeds ON speed > speed_limit
GROUP BY speed_limit
