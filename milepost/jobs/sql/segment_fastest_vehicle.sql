WITH parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS BIGINT) END
            FOR t IN string_split(line, ',')] AS f,
           f[1] AS time_s, f[2] AS vid, f[3] AS spd, f[4] AS xway,
           f[5] AS lane, f[6] AS dir, f[7] AS seg, f[8] AS pos
    FROM report_lines
),
kept AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM parsed
    WHERE seg = 50 AND COLUMNS(['time_s', 'vid', 'spd', 'xway']) IS NOT NULL
),
averages AS (
    SELECT vid, min(time_s) AS since, first(xway ORDER BY time_s, xway) AS road,
           (sum(spd) // count(*))::BIGINT AS speed
    FROM kept
    GROUP BY window_start, vid
)
SELECT since - (since % 36000 + 36000) % 36000 AS window_start,
       first(vid ORDER BY speed DESC, since, vid) AS vid,
       first(road ORDER BY since, vid) AS xway,
       max(speed) AS max_avg_speed,
       first(road ORDER BY speed DESC, since, vid) AS winner_xway
FROM averages
GROUP BY 1
