SELECT ticker, timestamp, count(*) OVER past AS quotes, avg(close) OVER past AS mean_close,
    min(close) OVER past AS min_close, max(close) OVER past AS max_close,
    floor(0.5 + sqrt(
        (quotes * sum(units * units) OVER past - sum(units) OVER past * sum(units) OVER past) / nullif(quotes * (quotes - 1), 0)
    ) / 100) / 10000 AS stddev_close,
    (sum(volume) OVER past)::BIGINT AS total_volume
FROM curated
WINDOW past AS (PARTITION BY ticker ORDER BY epoch_us(timestamp) RANGE 604799999999 PRECEDING)
