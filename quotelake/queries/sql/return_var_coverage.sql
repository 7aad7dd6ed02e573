WITH days AS (
    SELECT ticker, close - lead(close) OVER series > close * stddev_samp(change) OVER recent * 1.645 AS is_breach
    FROM daily_returns
    WINDOW series AS (PARTITION BY ticker ORDER BY date), recent AS (series ROWS 29 PRECEDING)
    QUALIFY count(*) OVER recent = 30 AND is_breach IS NOT NULL
)
SELECT ticker, count(*) AS tests, count(*) FILTER (is_breach) AS breaches, breaches / tests AS breach_rate,
    2 * ln(pow(breach_rate, breaches) * pow(1 - breach_rate, tests - breaches))
        - 2 * (breaches * ln(0.05) + (tests - breaches) * ln(0.95)) AS likelihood_ratio,
    likelihood_ratio > 3.841 AS is_rejected
FROM days
GROUP BY ticker
