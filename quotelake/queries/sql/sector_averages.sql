SELECT sector, count(DISTINCT ticker) AS num_stocks,
    ((2 * sum(volume) + count(*)) // (2 * count(*)))::DOUBLE AS avg_volume,
    (2 * sum(units) + 10000 * count(*)) // (20000 * count(*)) / 100 AS avg_price,
    (2 * sum(volatility_units) + count(volatility_units)) // (2 * count(volatility_units)) / 10000 AS avg_volatility
FROM curated
WHERE year = 2026
GROUP BY ALL
ORDER BY avg_volatility DESC NULLS LAST
