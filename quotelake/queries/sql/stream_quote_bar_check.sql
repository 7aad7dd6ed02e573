SELECT q.ticker, q.timestamp, q.close, b.bar_id, b.low AS bar_low, b.high AS bar_high,
    CASE WHEN isfinite(b.low + b.high) AND b.low > 0 AND b.high > 0 THEN q.close NOT BETWEEN 0.999 * b.low AND 1.001 * b.high END
        AS is_outside
FROM timely_quotes q
JOIN minute_bars b ON upper(trim(b.ticker, ' ')) = q.ticker
    AND epoch_us(q.timestamp) BETWEEN epoch_us(b.bar_time) AND epoch_us(b.bar_time) + 59999999
QUALIFY b.bar_id = max(b.bar_id) OVER (PARTITION BY q.ticker, q.timestamp)
