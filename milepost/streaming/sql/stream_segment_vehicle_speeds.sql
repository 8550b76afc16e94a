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
)
SELECT window_start, vid,
       first(xway ORDER BY time_s, xway) AS xway,
       (sum(spd) // count(*))::BIGINT AS avg_speed
FROM on_time
GROUP BY window_start, vid
