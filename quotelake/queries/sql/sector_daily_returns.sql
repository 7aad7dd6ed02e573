SELECT previous_sector AS sector, date, count(*) AS tickers, sum(change * previous_cap) / sum(previous_cap) AS weighted_return,
    100 * product(1 + weighted_return) OVER (PARTITION BY previous_sector ORDER BY date) AS index_level
FROM daily_returns
WHERE previous_sector IS NOT NULL AND previous_cap > 0
GROUP BY previous_sector, date
