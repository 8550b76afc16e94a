WITH traffic AS (
    SELECT *, (time_s - (time_s % 60 + 60) % 60) // 60 AS minute
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100 AND dir IN (0, 1) AND seg BETWEEN 0 AND 99
      AND COLUMNS(['time_s', 'vid', 'xway']) IS NOT NULL
), entries AS (
    SELECT *
    FROM (SELECT DISTINCT vid, time_s, xway, dir, seg, minute FROM traffic)
    WINDOW track AS (PARTITION BY vid ORDER BY time_s, xway, dir, seg)
    QUALIFY lag([xway, dir, seg]) OVER track IS DISTINCT FROM [xway, dir, seg]
         OR time_s - lag(time_s) OVER track > 120
), recent AS (
    SELECT vid, spd, xway, dir, seg, minute + unnest(range(1, 6)) AS minute FROM traffic
), look_backs AS (
    SELECT xway, dir, seg, minute, count(DISTINCT vid) AS n, avg(spd) AS avg_speed
    FROM recent
    GROUP BY xway, dir, seg, minute
), waivers AS (
    SELECT DISTINCT xway, dir, seg + if(dir = 0, -1, 1) * unnest(range(5)) AS seg, minute,
           true AS is_blocked
    FROM recent
    WHERE spd = 0
), charges AS (
    SELECT vid, time_s, xway, dir, seg, coalesce(n, 0) AS n_vehicles, avg_speed,
           is_blocked IS NOT NULL AS waived,
           if(avg_speed < 40 AND NOT waived, 2 * n * n, 0) AS toll
    FROM entries
    LEFT JOIN look_backs USING (xway, dir, seg, minute)
    LEFT JOIN waivers USING (xway, dir, seg, minute)
)
SELECT *, (sum(toll) OVER (PARTITION BY vid ORDER BY time_s, xway, dir, seg))::BIGINT AS balance
FROM charges
