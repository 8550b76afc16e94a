WITH files AS (
    SELECT file_name, list(line ORDER BY line_no) AS content, min(batch_no) AS batch,
           count(*) AS n_lines
    FROM report_lines
    GROUP BY file_name
)
SELECT file_name,
       first(file_name) OVER (PARTITION BY content ORDER BY batch, file_name) AS original_file,
       n_lines
FROM files
QUALIFY file_name != original_file
