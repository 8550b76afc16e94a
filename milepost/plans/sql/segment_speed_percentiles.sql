WITH places AS (
    SELECT xway, dir, seg, count(*) AS n_reports, list(spd ORDER BY spd) AS speeds,
           avg(spd) AS avg_speed, stddev_pop(spd) AS sd_speed
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100
      AND COLUMNS(['xway', 'dir', 'seg']) IS NOT NULL
    GROUP BY ALL
)
SELECT xway, dir, seg, n_reports,
       speeds[(15 * n_reports + 99) // 100] AS p15,
       speeds[(50 * n_reports + 99) // 100] AS p50,
       speeds[(85 * n_reports + 99) // 100] AS p85,
       avg_speed, sd_speed
FROM places
