WITH kept AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100 AND time_s IS NOT NULL AND vid IS NOT NULL
), watermarks AS (
    SELECT batch_no,
           max(max(time_s)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS watermark
    FROM kept
    GROUP BY batch_no
), spelled AS (
    SELECT window_start, vid, min(time_s) AS first_time, count(*) AS n_reports,
           string_agg(CASE WHEN spd < 20 THEN 'q' WHEN spd > 40 THEN 'f' ELSE '' END, ''
                      ORDER BY time_s, spd) AS states
    FROM kept JOIN watermarks USING (batch_no)
    WHERE watermark IS NULL OR watermark < window_start + 3600
    GROUP BY window_start, vid
)
SELECT window_start, vid, first_time, n_reports,
       len(regexp_extract_all(states, 'q+')) AS n_queues, states LIKE '%q' AS ends_queued
FROM spelled
