SELECT DISTINCT ON (ticker, close, price_change_pct, risk_tier, sector)
    ticker, timestamp AS latest_timestamp, close AS latest_price, price_change_pct AS daily_change_pct, risk_tier, sector
FROM curated
WHERE (year, month) = (2026, 3)
ORDER BY ticker, timestamp DESC
