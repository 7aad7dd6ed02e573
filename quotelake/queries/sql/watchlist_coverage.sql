SELECT watchlist_id, ticker, count(timestamp) AS quotes, max(timestamp) AS last_timestamp, arg_max(close, timestamp) AS last_close
FROM members LEFT JOIN quotes USING (ticker)
GROUP BY ALL
