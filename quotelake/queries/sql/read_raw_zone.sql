SELECT file_path, position,
    TRY_CAST(regexp_extract(file_path, 'year=(\d+)/', 1) AS INT) AS year,
    TRY_CAST(regexp_extract(file_path, 'month=(\d+)/', 1) AS INT) AS month,
    TRY_CAST(regexp_extract(file_path, 'day=(\d+)/', 1) AS INT) AS day,
    TRY_CAST(regexp_extract(file_path, 'hour=(\d+)/', 1) AS INT) AS hour,
    document IS NULL AS is_fragment, ticker, timestamp, open, high, low, close, volume, sector
FROM fields_of_pieces
