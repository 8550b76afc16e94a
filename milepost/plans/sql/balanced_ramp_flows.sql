WITH RECURSIVE ramps AS (
    SELECT xway, dir, seg, lane, count(*) AS n
    FROM position_reports
    WHERE xway IS NOT NULL AND dir IN (0, 1) AND seg BETWEEN 0 AND 99
    GROUP BY ALL
),
fitting AS (
    SELECT xway, dir, way_in.seg AS entry_seg, way_out.seg AS exit_seg,
           way_in.n AS n_entries, way_out.n AS n_exits, 1::DOUBLE AS flow, 0 AS step
    FROM ramps AS way_in JOIN ramps AS way_out USING (xway, dir)
    WHERE way_in.lane = 0 AND way_out.lane = 4
      AND CASE dir WHEN 0 THEN way_out.seg > way_in.seg ELSE way_out.seg < way_in.seg END
    UNION ALL
    SELECT xway, dir, entry_seg, exit_seg, n_entries, n_exits,
           flow * CASE step % 2
               WHEN 0 THEN n_entries / sum(flow) OVER (PARTITION BY xway, dir, entry_seg)
               ELSE n_exits / sum(flow) OVER (PARTITION BY xway, dir, exit_seg) END,
           step + 1
    FROM fitting
    WHERE step < 40
)
SELECT xway, dir, entry_seg, exit_seg, flow FROM fitting WHERE step = 40
