SELECT ticker, timestamp, close, volume, record_id, lag(close) OVER (PARTITION BY ticker ORDER BY timestamp) AS previous_close
FROM quotes
QUALIFY timestamp = max(timestamp) OVER (PARTITION BY ticker)
