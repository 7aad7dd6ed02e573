SELECT ticker, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS quotes,
    max(volatility_7d) AS peak_volatility, max(value_at_risk_1d) AS peak_var, max(timestamp) = max(newest) AS is_open
FROM (
    SELECT *, max(timestamp) OVER (PARTITION BY ticker) AS newest,
        count(*) FILTER (volatility_7d < 3) OVER (PARTITION BY ticker ORDER BY timestamp) AS episode
    FROM curated
)
WHERE volatility_7d >= 3
GROUP BY ticker, episode
