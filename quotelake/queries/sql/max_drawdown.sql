WITH troughs AS (
    SELECT DISTINCT ON (ticker) ticker, timestamp, max(close) OVER (PARTITION BY ticker ORDER BY timestamp) AS peak,
        1 - close / peak AS drawdown
    FROM quotes
    ORDER BY drawdown DESC, timestamp
)
SELECT t.ticker, t.drawdown AS max_drawdown, if(t.drawdown > 0, t.peak, NULL) AS peak_close, min(q.timestamp) AS peak_at,
    if(t.drawdown > 0, t.timestamp, NULL) AS trough_at, min(q.timestamp) FILTER (q.timestamp > t.timestamp) AS recovered_at
FROM troughs t
LEFT JOIN quotes q ON q.ticker = t.ticker AND q.close >= t.peak AND t.drawdown > 0
GROUP BY ALL
