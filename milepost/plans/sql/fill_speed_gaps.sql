WITH RECURSIVE observed AS (
    SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start,
           xway, dir, seg,
           avg(spd) AS avg_speed
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100 AND seg BETWEEN 0 AND 99
      AND COLUMNS(['time_s', 'xway', 'dir']) IS NOT NULL
    GROUP BY ALL
),
spreading AS (
    SELECT *, 0::BIGINT AS filled_round, 0 AS step FROM observed
    UNION ALL
    SELECT window_start, xway, dir, seg,
           coalesce(min(avg_speed) FILTER (is_own), avg(avg_speed)),
           coalesce(min(filled_round) FILTER (is_own), step + 1),
           step + 1
    FROM (
        SELECT window_start + unnest([0, 0, 0, -3600, 3600]) AS window_start,
               seg + unnest([0, -1, 1, 0, 0]) AS seg,
               unnest([true, false, false, false, false]) AS is_own,
               xway, dir, avg_speed, filled_round, step
        FROM spreading
        WHERE step < 5
    ) AS offers
    SEMI JOIN observed USING (window_start, xway, dir)
    WHERE seg BETWEEN 0 AND 99
    GROUP BY window_start, xway, dir, seg, step
)
SELECT * EXCLUDE (step) FROM spreading WHERE step = 5
