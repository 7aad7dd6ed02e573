SELECT watchlist_id, ticker, count(*) AS alerts, min(timestamp) AS first_alert, max(timestamp) AS last_alert,
    arg_max(volatility_7d, timestamp) AS last_volatility
FROM (
    SELECT * FROM indicators_of_timely_quotes
    QUALIFY volatility_7d >= 3 AND lag(volatility_7d) OVER (PARTITION BY ticker ORDER BY timestamp) < 3
)
JOIN members USING (ticker)
GROUP BY ALL
