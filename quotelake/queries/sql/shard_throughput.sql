WITH records AS (
    SELECT shard_id, date_trunc('hour', timezone('UTC', arrived_at)) AS hour_start, partition_key, strlen(data) AS size,
        sum(size) OVER (PARTITION BY shard_id, date_trunc('second', arrived_at)) AS second_bytes,
        count(*) OVER (PARTITION BY shard_id, hour_start, partition_key) AS key_records
    FROM messages
)
SELECT shard_id, hour_start, count(*) AS records, sum(size)::BIGINT AS data_bytes,
    max(second_bytes)::BIGINT AS peak_second_bytes,
    first(partition_key ORDER BY key_records DESC, partition_key) AS top_key, max(key_records) AS top_key_records
FROM records
GROUP BY ALL
