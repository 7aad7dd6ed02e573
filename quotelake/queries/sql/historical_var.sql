SELECT ticker, n AS return_days, -sorted[(n + 19) // 20] AS var_95, -sorted[(n + 99) // 100] AS var_99,
    -list_avg(sorted[1:(n + 19) // 20]) AS shortfall_95
FROM (SELECT ticker, count(*) AS n, list(change ORDER BY change) AS sorted FROM daily_returns WHERE year = 2026 GROUP BY ALL)
WHERE n >= 20
