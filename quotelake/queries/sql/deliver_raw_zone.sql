SELECT if(document IS NULL, 'errors', 'raw') AS zone,
    year(arrival)::INT AS year, month(arrival)::INT AS month, day(arrival)::INT AS day, hour(arrival)::INT AS hour,
    count(*) AS records, sum(strlen(data))::BIGINT AS data_bytes
FROM (SELECT *, timezone('UTC', arrived_at) AS arrival FROM messages)
GROUP BY ALL
