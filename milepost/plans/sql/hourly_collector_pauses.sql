WITH waits AS (
    SELECT received_s - (received_s % 3600 + 3600) % 3600 AS window_start,
           received_s - lag(received_s) OVER (PARTITION BY window_start ORDER BY received_s) AS wait
    FROM position_reports
)
SELECT window_start, coalesce(max(wait), 0) AS longest_pause_s FROM waits GROUP BY window_start
