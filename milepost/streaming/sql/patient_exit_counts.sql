WITH kept AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM position_reports
    WHERE lane = 4 AND time_s IS NOT NULL AND xway IS NOT NULL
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
    WHERE watermark IS NULL OR watermark < window_start + 3600 + 14400
)
SELECT window_start, min(time_s) AS first_time, xway, lane, count(*) AS n_reports
FROM on_time
GROUP BY ALL
