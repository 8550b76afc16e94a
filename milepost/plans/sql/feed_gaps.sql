WITH pairs AS (
    SELECT xway, time_s AS last_time,
           lead(time_s) OVER (PARTITION BY xway ORDER BY time_s) AS next_time
    FROM position_reports
    WHERE time_s IS NOT NULL AND xway IS NOT NULL
)
SELECT *, next_time - last_time AS gap_s FROM pairs WHERE next_time - last_time > 1800
