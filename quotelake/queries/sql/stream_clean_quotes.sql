SELECT sequence_number,
    CASE
        WHEN document IS NULL THEN 'malformed'
        WHEN NOT is_valid THEN 'invalid'
        WHEN arrived_at > timestamp + INTERVAL 24 HOUR THEN 'late'
        WHEN row_number() OVER (PARTITION BY is_valid, ticker, timestamp ORDER BY arrived_at, sequence_number) > 1 THEN 'duplicate'
        ELSE 'accepted'
    END AS status,
    if(is_valid, ticker, NULL) AS ticker, if(is_valid, timestamp, NULL) AS timestamp, if(is_valid, close, NULL) AS close
FROM standardized_of_fields_of_messages
