WITH hours AS (
    SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start,
           xway,
           count(DISTINCT vid) FILTER (lane = 0) AS n_entering,
           count(DISTINCT vid) FILTER (lane = 4) AS n_leaving
    FROM position_reports
    WHERE lane IN (0, 4) AND COLUMNS(['time_s', 'vid', 'xway']) IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       n_entering - n_leaving AS net_flow,
       (sum(n_entering - n_leaving) OVER (PARTITION BY xway ORDER BY window_start))::BIGINT
           AS running_balance
FROM hours
