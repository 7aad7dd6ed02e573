SELECT call_id, place::INT AS position, watchlist_id, timezone('UTC', called_at) AS called_at,
    partition_keys[place] AS partition_key,
    if(response IS NULL, 'CallFailed', response.records[place].error_code) AS error_code
FROM (SELECT *, generate_subscripts(partition_keys, 1) AS place FROM send_calls)
WHERE error_code IS NOT NULL
