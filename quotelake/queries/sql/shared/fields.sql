-- The typed quote fields of the JSON documents in {source}.
SELECT *,
    CASE WHEN json_type(document, 'ticker') = 'VARCHAR' THEN document ->> 'ticker' END AS ticker,
    CASE WHEN json_type(document, 'timestamp') = 'VARCHAR' THEN document ->> 'timestamp' END AS timestamp,
    CASE WHEN json_type(document, 'sector') = 'VARCHAR' THEN document ->> 'sector' END AS sector,
    TRY_CAST(document ->> 'open' AS DOUBLE) AS open,
    TRY_CAST(document ->> 'high' AS DOUBLE) AS high,
    TRY_CAST(document ->> 'low' AS DOUBLE) AS low,
    TRY_CAST(document ->> 'close' AS DOUBLE) AS close,
    CASE WHEN TRY_CAST(document ->> 'volume' AS DOUBLE) % 1 = 0 THEN TRY_CAST(document ->> 'volume' AS BIGINT) END AS volume
FROM {source}
