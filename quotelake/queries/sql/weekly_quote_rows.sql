SELECT ticker, timestamp, week(date)::INT AS week_of_year, year, close AS week_low, close AS week_high,
    arg_min(close, timestamp) OVER same_week AS week_open, arg_max(close, timestamp) OVER same_week AS week_close,
    volume AS total_volume
FROM quotes
WHERE year = 2026
WINDOW same_week AS (PARTITION BY ticker, week(date))
ORDER BY ticker, timestamp
