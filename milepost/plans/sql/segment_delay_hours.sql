WITH traffic AS (
    SELECT * FROM position_reports WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100
),
places AS (
    SELECT xway, dir, seg, list(spd ORDER BY spd)[(85 * count(*) + 99) // 100] AS free_speed
    FROM traffic
    GROUP BY ALL
)
SELECT xway, dir, seg, free_speed,
       count(*) * 30 / 3600 AS vehicle_hours,
       coalesce(sum(1 - spd / free_speed) FILTER (spd < free_speed), 0) * 30 / 3600 AS delay_hours
FROM traffic JOIN places USING (xway, dir, seg)
GROUP BY ALL
