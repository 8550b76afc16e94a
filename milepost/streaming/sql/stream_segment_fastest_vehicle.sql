WITH kept AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM position_reports
    WHERE seg = 50 AND COLUMNS(['time_s', 'vid', 'spd', 'xway']) IS NOT NULL
),
clock AS (
    SELECT batch_no,
           max(max(time_s)) OVER (
               ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS watermark
    FROM kept
    GROUP BY batch_no
),
on_time AS (
    SELECT *
    FROM kept JOIN clock USING (batch_no)
    WHERE watermark IS NULL OR watermark < window_start + 3600
),
averages AS (
    SELECT vid, min(time_s) AS since, first(xway ORDER BY time_s, xway) AS road,
           (sum(spd) // count(*))::BIGINT AS speed
    FROM on_time
    GROUP BY window_start, vid
)
SELECT since - (since % 36000 + 36000) % 36000 AS window_start,
       first(vid ORDER BY speed DESC, since, vid) AS vid,
       first(road ORDER BY since, vid) AS xway,
       max(speed) AS max_avg_speed,
       first(road ORDER BY speed DESC, since, vid) AS winner_xway
FROM averages
GROUP BY 1
