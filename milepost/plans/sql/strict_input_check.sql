WITH parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS BIGINT) END
            FOR t IN string_split(line, ',')] AS f,
           f[1] AS time_s, f[2] AS vid, f[3] AS spd, f[4] AS xway,
           f[5] AS lane, f[6] AS dir, f[7] AS seg, f[8] AS pos
    FROM report_lines
),
judged AS (
    SELECT file_name, line_no,
           unnest(['exit_counts', 'speeders', 'segment_speeds']) AS job,
           unnest([list_count([time_s, xway, lane]) < 3,
                   list_count([time_s, vid, spd, xway, dir, seg]) < 6,
                   list_count([time_s, vid, spd, xway, seg]) < 5]) AS bad
    FROM parsed
)
SELECT file_name, job,
       count(*) AS n_lines,
       count(*) FILTER (bad) AS n_bad,
       min(line_no) FILTER (bad) AS first_bad_line_no,
       NOT bool_or(bad) AS passes
FROM judged
GROUP BY file_name, job
