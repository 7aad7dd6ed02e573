SELECT *,
    lag(close) OVER days AS previous_close,
    lag(sector) OVER days AS previous_sector,
    lag(market_cap) OVER days AS previous_cap,
    close / previous_close - 1 AS change
FROM closes
WINDOW days AS (PARTITION BY ticker ORDER BY date)
QUALIFY previous_close IS NOT NULL
