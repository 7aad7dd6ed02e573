SELECT ticker, count(*) AS return_days,
    if(min(market) < max(market), regr_slope(change, market), NULL) AS beta,
    if(min(market) < max(market), regr_intercept(change, market), NULL) AS alpha,
    if(min(market) < max(market) AND min(change) < max(change), corr(change, market) ** 2, NULL) AS r_squared
FROM (SELECT *, avg(change) OVER (PARTITION BY date) AS market FROM daily_returns)
GROUP BY ALL
HAVING count(*) >= 20
