WITH parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS BIGINT) END
            FOR t IN string_split(line, ',')] AS f,
           f[1] AS time_s, f[2] AS vid, f[3] AS spd, f[4] AS xway,
           f[5] AS lane, f[6] AS dir, f[7] AS seg, f[8] AS pos
    FROM report_lines
),
accepted AS (
    SELECT * FROM parsed
    WHERE COLUMNS(['time_s', 'vid', 'spd', 'xway', 'lane', 'dir', 'seg']) IS NOT NULL
)
SELECT time_s, vid, spd, xway, lane, dir, seg, min(pos) AS pos, min(batch_no) AS batch_no
FROM accepted ANTI JOIN position_reports USING (time_s, vid, spd, xway, lane, dir, seg)
GROUP BY ALL
