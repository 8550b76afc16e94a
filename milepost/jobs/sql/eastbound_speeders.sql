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
    WHERE dir = 0 AND seg BETWEEN 40 AND 60
      AND COLUMNS(['time_s', 'vid', 'spd', 'xway']) IS NOT NULL
),
speeders AS (
    SELECT window_start, vid, min(time_s) AS since, first(xway ORDER BY time_s, xway) AS road
    FROM kept
    GROUP BY window_start, vid
    HAVING avg(spd) > 60
)
SELECT window_start,
       min(since) AS first_time,
       first(road ORDER BY since, vid) AS xway,
       count(*) AS n_speeders,
       '[ ' || string_agg(vid, ' - ' ORDER BY since, vid) || ' ]' AS vids
FROM speeders
GROUP BY window_start
