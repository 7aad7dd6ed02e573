SELECT arrived_at::DATE AS arrival_date, count(*) AS raw_rows,
    count(*) FILTER (fate = 'missing') AS missing_rows, count(*) FILTER (fate = 'invalid') AS invalid_rows,
    count(*) FILTER (fate = 'duplicate') AS duplicate_rows, count(*) FILTER (fate = 'kept') AS kept_rows
FROM (
    SELECT arrived_at, CASE
        WHEN coalesce(ticker, '') = '' OR timestamp IS NULL OR close IS NULL OR volume IS NULL THEN 'missing'
        WHEN NOT is_valid THEN 'invalid'
        WHEN row_number() OVER (PARTITION BY is_valid, ticker, timestamp ORDER BY arrived_at, record_id) > 1 THEN 'duplicate'
        ELSE 'kept'
    END AS fate
    FROM standardized_of_raw_quotes
)
GROUP BY ALL
