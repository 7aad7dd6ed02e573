SELECT ticker, lag(timestamp) OVER (PARTITION BY ticker, date ORDER BY timestamp) AS gap_start, timestamp AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 - 1 AS missed_polls
FROM quotes
QUALIFY gap_seconds > 300
