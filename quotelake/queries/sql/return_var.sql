SELECT ticker, date, close, stddev_samp(change) OVER recent AS return_volatility, close * return_volatility * 1.645 AS return_var_1d
FROM daily_returns
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
QUALIFY count(*) OVER recent = 30
