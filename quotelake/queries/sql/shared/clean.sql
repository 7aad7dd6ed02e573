-- The first valid copy of each quote in {source}.
SELECT *, timestamp::DATE AS date, year(timestamp)::INT AS year, month(timestamp)::INT AS month
FROM standardized_of_{source}
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY ticker, timestamp ORDER BY arrived_at, record_id) = 1
