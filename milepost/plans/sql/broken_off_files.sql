WITH files AS (
    SELECT file_name, list(line ORDER BY line_no) AS content, count(*) AS n_lines
    FROM report_lines
    GROUP BY file_name
)
SELECT part.file_name,
       first(whole.file_name ORDER BY whole.n_lines DESC, whole.file_name) AS longer_file,
       part.n_lines
FROM files AS part JOIN files AS whole ON part.content[1] = whole.content[1]
WHERE part.n_lines < whole.n_lines AND part.content = whole.content[1:part.n_lines]
GROUP BY ALL
