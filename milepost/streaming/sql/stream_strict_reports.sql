WITH parsed AS (
    SELECT batch_no, file_name, line_no,
           [if(regexp_full_match(text, '[+-]?[0-9]+'), try_cast(text AS BIGINT), NULL)
            FOR text IN string_split(line, ',')[1:7]] AS f
    FROM report_lines
), judged AS (
    SELECT 'exit_counts' AS job, *, list_count([f[1], f[4], f[5]]) < 3 AS is_bad, f[5] = 4 AS is_wanted
    FROM parsed
    UNION ALL
    SELECT 'speeders', *, list_count([f[1], f[2], f[3], f[4], f[6], f[7]]) < 6,
           f[6] = 0 AND f[7] BETWEEN 40 AND 60
    FROM parsed
    UNION ALL
    SELECT 'segment_speeds', *, list_count([f[1], f[2], f[3], f[4], f[7]]) < 5, f[7] = 50
    FROM parsed
), marked AS (
    SELECT *, bool_or(is_bad) OVER (PARTITION BY job, batch_no, file_name) AS is_withdrawn
    FROM judged
), timed AS (
    SELECT *, if(is_wanted AND NOT is_withdrawn, f[1] - (f[1] % 3600 + 3600) % 3600, NULL) AS hour
    FROM marked
), clock AS (
    SELECT job, batch_no,
           max(max(hour)) OVER (PARTITION BY job ORDER BY batch_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_hour
    FROM timed
    GROUP BY job, batch_no
)
SELECT job, batch_no,
       min(file_name) FILTER (WHERE is_bad) AS bad_file,
       first(line_no ORDER BY file_name, line_no) FILTER (WHERE is_bad) AS bad_line_no,
       count(*) FILTER (WHERE is_withdrawn) AS n_withdrawn,
       count(*) FILTER (WHERE hour < latest_hour) AS n_late,
       count(hour) - n_late AS n_counted
FROM timed JOIN clock USING (job, batch_no)
GROUP BY job, batch_no
