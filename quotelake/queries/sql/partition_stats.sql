SELECT year, month, count(*) AS records, count(DISTINCT ticker) AS unique_tickers FROM quotes GROUP BY ALL ORDER BY ALL
