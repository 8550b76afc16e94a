WITH kept AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM position_reports
    WHERE dir = 0 AND seg BETWEEN 40 AND 60
      AND COLUMNS(['time_s', 'vid', 'spd', 'xway']) IS NOT NULL
),
speeders AS (
    SELECT window_start, vid, min(time_s) AS since, first(xway ORDER BY time_s, xway) AS road
    FROM kept
    GROUP BY window_start, vid
    HAVING avg(spd) > 60
)
SELECT min(since) AS first_time,
       first(road ORDER BY since, vid) AS xway,
       count(*) AS n_speeders,
       '[ ' || string_agg(vid, ' - ' ORDER BY since, vid) || ' ]' AS vids
FROM speeders
GROUP BY window_start
