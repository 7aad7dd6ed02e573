SELECT watchlist_id, count(*) AS calls, sum(offered)::BIGINT AS records_offered,
    sum(CASE WHEN raised THEN 0 WHEN single THEN 1 WHEN offered > 0 THEN offered - failed ELSE 0 END)::BIGINT AS records_sent,
    sum(CASE WHEN single THEN raised::INT WHEN offered > 0 THEN failed ELSE 0 END)::BIGINT AS errors,
    sum(CASE WHEN raised AND NOT single THEN offered ELSE 0 END)::BIGINT AS records_lost
FROM (
    SELECT watchlist_id, coalesce(len(partition_keys), 0) AS offered, call_type = 'single' AS single,
        response IS NULL AS raised, coalesce(response.failed_record_count, 0) AS failed
    FROM send_calls
)
GROUP BY ALL
