SELECT ticker, timestamp, date, close, volatility_7d, value_at_risk_1d, volume, volume_spike
FROM curated
WHERE year = 2026 AND (volatility_7d >= 3 OR volatility_7d IS NULL)
ORDER BY volatility_7d DESC NULLS LAST
