SELECT ticker, date, close, max(close) OVER past AS prior_high, min(close) OVER past AS prior_low,
    count(*) OVER past AS prior_days, if(close > prior_high, 'HIGH', 'LOW') AS breakout
FROM closes
WINDOW past AS (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY prior_days >= 20 AND close NOT BETWEEN prior_low AND prior_high
