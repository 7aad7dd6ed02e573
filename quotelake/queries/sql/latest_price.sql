SELECT DISTINCT ON (ticker) ticker, timestamp AS latest_timestamp, close AS latest_price, price_change_pct, risk_tier, sector
FROM curated
WHERE (year, month) = (2026, 3)
ORDER BY ticker, timestamp DESC
