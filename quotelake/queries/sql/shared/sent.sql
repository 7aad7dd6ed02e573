-- The producer's records as they come off the stream.
SELECT * REPLACE (strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f') AS timestamp),
    timezone('UTC', produced.timestamp) AS arrived_at, poll_id AS record_id
FROM produced
