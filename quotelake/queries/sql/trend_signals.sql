SELECT ticker, timestamp, date, close, ma_7, ma_30, above_ma_7, above_ma_30, signal
FROM curated
WHERE year = 2026
ORDER BY ticker, timestamp
