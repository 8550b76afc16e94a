WITH kept AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM position_reports
    WHERE seg = 50 AND COLUMNS(['time_s', 'vid', 'spd', 'xway']) IS NOT NULL
),
averages AS (
    SELECT vid, min(time_s) AS since, first(xway ORDER BY time_s, xway) AS road,
           (sum(spd) // count(*))::BIGINT AS speed
    FROM kept
    GROUP BY window_start, vid
)
SELECT since - (since % 36000 + 36000) % 36000 AS window_start,
       first(vid ORDER BY speed DESC, since, vid) AS vid,
       first(since ORDER BY speed DESC, since, vid) AS first_time,
       first(road ORDER BY speed DESC, since, vid) AS winner_xway,
       first(road ORDER BY since, vid) AS xway,
       max(speed) AS max_avg_speed,
       count(*) AS n_groups
FROM averages
GROUP BY 1
