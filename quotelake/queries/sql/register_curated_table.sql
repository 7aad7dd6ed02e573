SELECT year, month, ticker, count(*) AS records, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
    sum(volume)::BIGINT AS total_volume
FROM quotes
GROUP BY ALL
