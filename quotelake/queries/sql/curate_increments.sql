SELECT ticker, timestamp, close, price_change_pct, ma_30, volatility_7d, risk_tier FROM curated
