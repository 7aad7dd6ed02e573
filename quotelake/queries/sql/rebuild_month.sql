SELECT ticker, timestamp, year, month, close, ma_30, volatility_7d
FROM (
    SELECT * FROM curated WHERE (year, month) = (2026, 3)
    UNION ALL
    SELECT * FROM indicators_of_first_build WHERE (year, month) <> (2026, 3)
)
