WITH parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS BIGINT) END
            FOR t IN string_split(line, ',')] AS f,
           f[1] AS time_s, f[2] AS vid, f[3] AS spd, f[4] AS xway,
           f[5] AS lane, f[6] AS dir, f[7] AS seg, f[8] AS pos
    FROM report_lines
),
lagged AS (
    SELECT *, max(time_s) OVER (PARTITION BY file_name ORDER BY line_no) - time_s AS lag_s
    FROM parsed
)
SELECT file_name,
       count(time_s) AS n_timed,
       count(*) FILTER (lag_s > 0) AS n_out_of_order,
       coalesce(max(lag_s), 0) AS max_lag_s
FROM lagged
GROUP BY file_name
