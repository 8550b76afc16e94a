WITH traffic AS (
    SELECT *
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100 AND dir IN (0, 1) AND seg BETWEEN 0 AND 99
      AND COLUMNS(['time_s', 'vid', 'xway']) IS NOT NULL
), standstills AS (
    SELECT *, seg + if(dir = 0, -1, 1) * unnest(range(5)) AS seg_behind FROM traffic WHERE spd = 0
)
SELECT r.vid, r.time_s, r.xway, r.dir, r.seg, s.seg AS blocked_seg, min(r.batch_no) AS batch_no
FROM traffic AS r
JOIN standstills AS s ON s.xway = r.xway AND s.dir = r.dir AND s.seg_behind = r.seg
WHERE r.spd > 0 AND s.vid != r.vid AND r.time_s - s.time_s BETWEEN 1 AND 60
  AND s.batch_no <= r.batch_no AND s.received_s <= r.received_s
GROUP BY ALL
