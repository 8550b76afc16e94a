WITH RECURSIVE trimming AS (
    SELECT xway, dir, seg, count(*) AS n_reports, list(spd::HUGEINT) AS kept, 0::BIGINT AS n_rounds
    FROM position_reports
    WHERE COLUMNS(['spd', 'xway', 'dir', 'seg']) IS NOT NULL
    GROUP BY xway, dir, seg
    UNION ALL
    SELECT xway, dir, seg, n_reports, inliers, n_rounds + 1
    FROM (
        SELECT *,
               [v FOR v IN kept
                IF (n * v - total) * (n * v - total) <= 9 * (n * squares - total * total)]
                   AS inliers
        FROM (
            SELECT *, len(kept) AS n, list_sum(kept) AS total,
                   list_sum([v * v FOR v IN kept]) AS squares
            FROM trimming
        )
    )
    WHERE len(inliers) < n
)
SELECT xway, dir, seg, n_reports, len(kept) AS n_kept, n_rounds,
       list_avg(kept) AS avg_speed,
       list_min(kept)::BIGINT AS min_speed,
       list_max(kept)::BIGINT AS max_speed
FROM trimming
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY xway, dir, seg)
