WITH kept AS (
    SELECT 'exit_counts' AS job, time_s, received_s FROM position_reports WHERE lane = 4
    UNION ALL
    SELECT 'speeders', time_s, received_s FROM position_reports
    WHERE dir = 0 AND seg BETWEEN 40 AND 60
    UNION ALL
    SELECT 'segment_speeds', time_s, received_s FROM position_reports WHERE seg = 50
),
judged AS (
    SELECT job, time_s,
           max(time_s) OVER (
               PARTITION BY job ORDER BY received_s
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - (time_s - (time_s % 3600 + 3600) % 3600 + 3600) AS overdue
    FROM kept
),
cases AS (
    SELECT job, unnest([0, 60, 600, 3600, 14400, 43200])::BIGINT AS allowance_s
    FROM (VALUES ('exit_counts'), ('speeders'), ('segment_speeds')) AS jobs(job)
)
SELECT job, allowance_s,
       count(time_s) AS n_reports,
       count(*) FILTER (overdue >= allowance_s) AS n_lost
FROM cases LEFT JOIN judged USING (job)
GROUP BY ALL
