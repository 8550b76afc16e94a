WITH parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS BIGINT) END
            FOR t IN string_split(line, ',')] AS f,
           f[1] AS time_s, f[2] AS vid, f[3] AS spd, f[4] AS xway,
           f[5] AS lane, f[6] AS dir, f[7] AS seg, f[8] AS pos
    FROM report_lines
),
timed AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM parsed
    WHERE time_s IS NOT NULL AND xway IS NOT NULL
),
findings AS (
    SELECT window_start, 'exit' AS kind, NULL AS speed FROM timed WHERE lane = 4
    UNION ALL
    SELECT window_start, 'speeder', NULL
    FROM timed
    WHERE dir = 0 AND seg BETWEEN 40 AND 60 AND vid IS NOT NULL AND spd IS NOT NULL
    GROUP BY window_start, vid
    HAVING avg(spd) > 60
    UNION ALL
    SELECT window_start, 'vehicle', (sum(spd) // count(*))::BIGINT
    FROM timed
    WHERE seg = 50 AND vid IS NOT NULL AND spd IS NOT NULL
    GROUP BY window_start, vid
)
SELECT window_start,
       count(*) FILTER (kind = 'exit') AS n_exit_reports,
       count(*) FILTER (kind = 'speeder') AS n_speeders,
       count(*) FILTER (kind = 'vehicle') AS n_segment_vehicles,
       max(speed) AS max_avg_speed
FROM findings
GROUP BY window_start
