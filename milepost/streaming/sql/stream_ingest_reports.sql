WITH parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS BIGINT) END
            FOR t IN string_split(line, ',')] AS f,
           f[1] AS time_s, f[2] AS vid, f[3] AS spd, f[4] AS xway,
           f[5] AS lane, f[6] AS dir, f[7] AS seg, f[8] AS pos
    FROM report_lines
),
judged AS (SELECT *, list_count(f[1:7]) = 7 AS accepted FROM parsed)
SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (NOT accepted) AS n_rejected,
       min(time_s) FILTER (accepted) AS min_time,
       max(time_s) FILTER (accepted) AS max_time
FROM judged
GROUP BY file_name
