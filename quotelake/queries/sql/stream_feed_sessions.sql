WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY ticker ORDER BY timestamp) + INTERVAL 300 SECOND AS after_gap
    FROM timely_quotes
)
SELECT ticker, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS quotes,
    arg_min(close, timestamp) AS first_close, arg_max(close, timestamp) AS last_close, sum(volume)::BIGINT AS total_volume
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY ticker ORDER BY timestamp) AS gaps FROM marked)
GROUP BY ticker, gaps
