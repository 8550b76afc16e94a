WITH intervals AS (
    SELECT vid, count(DISTINCT time_s) > 1 OR count(DISTINCT pos) > 1 AS clash
    FROM position_reports
    WHERE vid IS NOT NULL AND time_s IS NOT NULL
    GROUP BY vid, time_s - (time_s % 30 + 30) % 30
),
shared_ids AS (SELECT vid FROM intervals WHERE clash GROUP BY vid HAVING count(*) >= 3),
moves AS (
    SELECT vid,
           lag(xway) OVER track AS from_xway,
           xway AS to_xway,
           time_s - lag(time_s) OVER track AS elapsed
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND COLUMNS(['vid', 'time_s', 'xway']) IS NOT NULL
    WINDOW track AS (PARTITION BY vid ORDER BY time_s, xway)
)
SELECT from_xway, to_xway, count(*) AS n_changes, count(DISTINCT vid) AS n_vehicles
FROM moves ANTI JOIN shared_ids USING (vid)
WHERE from_xway != to_xway AND elapsed BETWEEN 1 AND 60
GROUP BY ALL
