WITH kept AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
    FROM position_reports
    WHERE dir = 0 AND seg BETWEEN 40 AND 60
      AND COLUMNS(['time_s', 'vid', 'spd', 'xway']) IS NOT NULL
),
clock AS (
    SELECT batch_no,
           max(max(time_s)) OVER (
               ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS watermark
    FROM kept
    GROUP BY batch_no
),
judged AS (
    SELECT *, coalesce(watermark >= window_start + 3600, false) AS late
    FROM kept JOIN clock USING (batch_no)
)
SELECT window_start, vid,
       CASE WHEN avg(spd) > 60 THEN 'added' ELSE 'withdrawn' END AS revision,
       avg(spd) FILTER (NOT late) AS published_speed,
       avg(spd) AS final_speed,
       count(*) FILTER (late) AS n_late
FROM judged
GROUP BY window_start, vid
HAVING coalesce(published_speed > 60, false) != (final_speed > 60)
