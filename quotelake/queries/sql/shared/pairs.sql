-- Tickers that share a watchlist, with the correlation of their returns.
SELECT ticker_a, ticker_b, shared_lists, count(*) AS common_days,
    CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_lists
    FROM members a JOIN members b ON a.watchlist_id = b.watchlist_id AND a.ticker < b.ticker
    GROUP BY ALL
)
JOIN daily_returns a ON a.ticker = ticker_a
JOIN daily_returns b ON b.ticker = ticker_b AND b.date = a.date
GROUP BY ALL
HAVING count(*) >= 20
