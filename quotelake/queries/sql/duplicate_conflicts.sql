SELECT ticker, timestamp, count(DISTINCT record_id) AS copies, count(DISTINCT (open, high, low, close, volume)) AS variants,
    min(close) FILTER (isfinite(close)) AS min_close, max(close) FILTER (isfinite(close)) AS max_close,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM standardized_of_raw_quotes
WHERE ticker <> '' AND timestamp IS NOT NULL
GROUP BY ALL
HAVING copies > 1
