SELECT ticker, min(timestamp) AS run_start, max(timestamp) AS run_end, count(*) AS quotes, close, volume
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY ticker ORDER BY timestamp)
        - row_number() OVER (PARTITION BY ticker, open, high, low, close, volume ORDER BY timestamp) AS run
    FROM quotes
)
GROUP BY ticker, open, high, low, close, volume, run
HAVING count(*) >= 3
