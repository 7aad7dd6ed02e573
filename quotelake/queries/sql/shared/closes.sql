SELECT * FROM quotes QUALIFY timestamp = max(timestamp) OVER (PARTITION BY ticker, date)
