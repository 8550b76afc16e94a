WITH settings AS (
    SELECT xway, seg, from_s, min(speed_limit) AS speed_limit
    FROM posted_limits
    WHERE from_s IS NOT NULL AND speed_limit IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT r.*, speed_limit, spd - speed_limit AS excess
    FROM position_reports AS r
    ASOF JOIN settings AS s ON r.xway = s.xway AND r.seg = s.seg AND r.time_s >= s.from_s
    WHERE vid IS NOT NULL AND spd IS NOT NULL
)
SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start,
       vid,
       avg(excess) AS avg_excess,
       count(*) AS n_reports,
       count(*) FILTER (excess > 0) AS n_over,
       max(excess) AS max_excess
FROM judged
GROUP BY window_start, vid
HAVING avg(excess) > 0
