WITH RECURSIVE slow AS (
    SELECT xway, dir, seg, time_s - (time_s % 300 + 300) % 300 AS slot, count(*) AS n
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100
      AND COLUMNS(['time_s', 'xway', 'dir', 'seg']) IS NOT NULL
    GROUP BY xway, dir, seg, slot
    HAVING avg(spd) < 30
),
cells AS (SELECT *, row_number() OVER (ORDER BY xway, dir, slot, seg) AS id FROM slow),
touching AS (
    SELECT a.id AS here, b.id AS there
    FROM cells AS a JOIN cells AS b USING (xway, dir)
    WHERE abs(a.seg - b.seg) <= 1 AND abs(a.slot - b.slot) <= 300
),
reached AS (
    SELECT id AS origin, id FROM cells
    UNION
    SELECT origin, there FROM reached JOIN touching ON here = id WHERE there > origin
),
regions AS (SELECT id, min(origin) AS region FROM reached GROUP BY id)
SELECT xway, dir,
       min(slot) AS start_s, arg_min(seg, id) AS first_seg, max(slot) + 300 AS end_s,
       min(seg) AS min_seg, max(seg) AS max_seg,
       count(*) AS n_cells, sum(n)::BIGINT AS n_reports
FROM cells JOIN regions USING (id)
GROUP BY xway, dir, region
