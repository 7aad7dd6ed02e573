WITH sides AS (
    SELECT true AS is_stored, * FROM indicators_of_first_build
    UNION ALL
    SELECT false, * FROM curated
), versions AS (
    SELECT year, month, ticker, count(*) FILTER (is_stored) AS stored, count(*) FILTER (NOT is_stored) AS expected
    FROM sides
    GROUP BY year, month, ticker, timestamp, price_change, ma_7, ma_14, ma_30, vol_ma_7, volatility_7d
)
SELECT year, month, ticker,
    CASE WHEN sum(stored) = 0 THEN 'MISSING' WHEN sum(expected) = 0 THEN 'ORPHANED' ELSE 'STALE' END AS status,
    sum(stored)::BIGINT AS stored_rows, sum(expected)::BIGINT AS expected_rows
FROM versions
GROUP BY year, month, ticker
HAVING bool_or(stored <> expected)
