-- Each record of the stream once, with its data as a JSON object if it is one.
SELECT *, sequence_number AS record_id,
    CASE WHEN json_type(TRY_CAST(data AS JSON)) = 'OBJECT' THEN TRY_CAST(data AS JSON) END AS document
FROM (SELECT DISTINCT * FROM stream_records)
