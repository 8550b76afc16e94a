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
SELECT 'speeds' AS output, vid, road AS xway, speed AS avg_speed FROM averages
UNION ALL
SELECT 'fastest',
       first(vid ORDER BY speed DESC, since, vid),
       first(road ORDER BY since, vid),
       max(speed)
FROM averages
GROUP BY since - (since % 36000 + 36000) % 36000
