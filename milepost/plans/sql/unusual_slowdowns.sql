WITH cells AS (
    SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start,
           xway, dir, seg,
           sum(spd) AS total,
           count(*) AS n
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100
      AND COLUMNS(['time_s', 'xway', 'dir', 'seg']) IS NOT NULL
    GROUP BY ALL
)
SELECT cell.window_start, xway, dir, seg,
       cell.total / cell.n AS avg_speed,
       cell.n AS n_reports,
       sum(other.total) / sum(other.n) AS usual_speed,
       sum(other.n)::BIGINT AS n_usual
FROM cells AS cell JOIN cells AS other USING (xway, dir, seg)
WHERE cell.window_start != other.window_start
  AND (cell.window_start - other.window_start) % 86400 = 0
GROUP BY cell.window_start, xway, dir, seg, cell.total, cell.n
HAVING 2 * cell.total * sum(other.n) < sum(other.total) * cell.n
