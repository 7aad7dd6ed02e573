SELECT ticker, risk_tier, count(*) AS data_points,
    (2 * sum(units) + 10000 * count(*)) // (20000 * count(*)) / 100 AS avg_price,
    (2 * sum(volatility_units) + count(volatility_units)) // (2 * count(volatility_units)) / 10000 AS avg_volatility,
    max(value_at_risk_1d) AS max_var_1d
FROM indicators_of_clean_of_fields_of_messages
WHERE year = 2026
GROUP BY ALL
