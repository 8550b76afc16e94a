WITH kept AS (
    SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS hour_start,
           time_s - (time_s % 36000 + 36000) % 36000 AS window_start
    FROM position_reports
    WHERE seg = 50 AND COLUMNS(['time_s', 'vid', 'spd']) IS NOT NULL
), watermarks AS (
    SELECT batch_no,
           max(max(time_s)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS watermark
    FROM kept
    GROUP BY batch_no
), averages AS (
    SELECT window_start, vid, min(time_s) AS first_time, avg(spd) > 60 AS is_speeding
    FROM kept JOIN watermarks USING (batch_no)
    WHERE watermark IS NULL OR watermark < hour_start + 3600
    GROUP BY window_start, hour_start, vid
), numbered AS (
    SELECT *, sum(if(is_speeding, 0, 1)) OVER (PARTITION BY window_start ORDER BY first_time, vid)
               AS streak_no
    FROM averages
), streaks AS (
    SELECT window_start, streak_no, count(*) AS n, count(*) FILTER (WHERE is_speeding) AS length,
           first(vid ORDER BY first_time, vid) FILTER (WHERE is_speeding) AS first_vid
    FROM numbered
    GROUP BY window_start, streak_no
)
SELECT window_start, sum(n)::BIGINT AS n_groups, count(first_vid) AS n_streaks,
       max(length) AS longest_streak, first(first_vid ORDER BY length DESC, streak_no) AS lead_vid
FROM streaks
GROUP BY window_start
