SELECT watchlist_id, size AS members, count(*) AS return_days, avg(change) AS mean_return, stddev_samp(change) AS volatility,
    min(change) AS worst_return, 1.645 * stddev_samp(change) AS var_95
FROM (
    SELECT watchlist_id, date, avg(change) AS change FROM members JOIN daily_returns USING (ticker) WHERE year = 2026 GROUP BY ALL
)
JOIN (SELECT watchlist_id, count(*) AS size FROM members GROUP BY ALL) USING (watchlist_id)
GROUP BY ALL
HAVING count(*) >= 20
