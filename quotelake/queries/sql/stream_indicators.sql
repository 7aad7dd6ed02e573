SELECT ticker, timestamp, close, price_change_pct, ma_7, ma_30, volatility_7d, value_at_risk_1d, risk_tier
FROM indicators_of_timely_quotes
