SELECT ticker, time_bucket(INTERVAL 5 MINUTE, timestamp) AS period_start, arg_min(close, timestamp) AS open,
    max(close) AS high, min(close) AS low, arg_max(close, timestamp) AS close, sum(volume)::BIGINT AS volume, count(*) AS quotes
FROM timely_quotes
GROUP BY ALL
