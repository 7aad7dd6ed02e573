WITH objects AS (
    SELECT year(timezone('UTC', arrived_at))::INT AS year, month(timezone('UTC', arrived_at))::INT AS month, document,
        count(*) OVER (PARTITION BY year, month) AS in_month
    FROM messages
    WHERE document IS NOT NULL
)
SELECT year, month, field_name,
    CASE json_type(document, '/' || field_name)
        WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
        ELSE lower(json_type(document, '/' || field_name))
    END AS json_type,
    count(*) AS records, count(*) / max(in_month) AS share
FROM (SELECT *, unnest(json_keys(document)) AS field_name FROM objects)
GROUP BY ALL
