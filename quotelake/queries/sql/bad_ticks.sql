WITH judged AS (
    SELECT ticker, timestamp, close, units, list_sort(list(units) OVER neighbors) AS around,
        around[(len(around) + 1) // 2] + around[len(around) // 2 + 1] AS twice_median
    FROM curated
    WINDOW neighbors AS (PARTITION BY ticker ORDER BY timestamp ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY len(around) >= 4
)
SELECT ticker, timestamp, close, twice_median / 2e6 AS neighbor_median,
    sign(2 * units - twice_median) * ((20000 * abs(2 * units - twice_median) + twice_median) // (2 * twice_median)) / 100
        AS deviation_pct
FROM judged
WHERE abs(deviation_pct) > 20
