WITH fields AS (
    SELECT *, string_split(line, ',')[place] AS field
    FROM (SELECT *, unnest(range(1, 8)) AS place FROM report_lines)
),
judged AS (
    SELECT *,
           CASE WHEN field IS NULL THEN 'missing'
                WHEN field = '' THEN 'empty'
                WHEN NOT regexp_full_match(field, '[+-]?[0-9]+') THEN 'not_integer'
                WHEN try_cast(field AS BIGINT) IS NULL THEN 'overflow' END AS fault
    FROM fields
)
SELECT file_name, line_no, line,
       ['time', 'vid', 'spd', 'xway', 'lane', 'dir', 'seg'][min(place)] AS field_name,
       arg_min(fault, place) AS reason,
       count(*) AS n_faults
FROM judged
WHERE fault IS NOT NULL
GROUP BY file_name, line_no, line
