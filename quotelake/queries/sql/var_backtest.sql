WITH tests AS (
    SELECT ticker, value_at_risk_1d,
        round((units - lead(units) OVER (PARTITION BY ticker ORDER BY date)) / 10000) / 100 AS loss
    FROM (SELECT * FROM curated QUALIFY timestamp = max(timestamp) OVER (PARTITION BY ticker, date))
    QUALIFY loss IS NOT NULL AND value_at_risk_1d IS NOT NULL
)
SELECT ticker, count(*) AS tests, count(*) FILTER (loss > value_at_risk_1d) AS breaches, breaches / count(*) AS breach_rate,
    round(max(loss - value_at_risk_1d) FILTER (loss > value_at_risk_1d), 2) AS worst_excess
FROM tests
GROUP BY ticker
