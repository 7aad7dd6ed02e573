-- The rolling columns over {source}. Prices are whole millionths, and (2n + d) // 2d rounds n / d.
WITH exact AS (
    SELECT *,
        (close::DECIMAL(24, 6) * 1000000)::HUGEINT AS units,
        (open::DECIMAL(24, 6) * 1000000)::HUGEINT AS open_units,
        (round(high::DECIMAL(24, 6) - low::DECIMAL(24, 6), 2) * 1000000)::HUGEINT AS range_units
    FROM {source}
), framed AS (
    SELECT *,
        close - lag(close) OVER series AS price_change,
        lag(units) OVER series AS earlier,
        (2 * sum(units) OVER last_7 + 10000 * count(*) OVER last_7) // (20000 * count(*) OVER last_7) / 100 AS ma_7,
        (2 * sum(units) OVER last_14 + 10000 * count(*) OVER last_14) // (20000 * count(*) OVER last_14) / 100 AS ma_14,
        (2 * sum(units) OVER last_30 + 10000 * count(*) OVER last_30) // (20000 * count(*) OVER last_30) / 100 AS ma_30,
        ((2 * sum(volume) OVER last_7 + count(*) OVER last_7) // (2 * count(*) OVER last_7))::DOUBLE AS vol_ma_7,
        floor(0.5 + sqrt(
            (count(*) OVER last_7 * sum(units * units) OVER last_7 - sum(units) OVER last_7 * sum(units) OVER last_7)
            / nullif(count(*) OVER last_7 * (count(*) OVER last_7 - 1), 0)
        ) / 100)::HUGEINT AS volatility_units
    FROM exact
    WINDOW series AS (PARTITION BY ticker ORDER BY timestamp),
        last_7 AS (series ROWS 6 PRECEDING),
        last_14 AS (series ROWS 13 PRECEDING),
        last_30 AS (series ROWS 29 PRECEDING)
)
SELECT *,
    sign(units - earlier) * ((2000000 * abs(units - earlier) + earlier) // (2 * earlier)) / 10000 AS price_change_pct,
    range_units / 1000000 AS intraday_range,
    sign(range_units) * ((2000000 * abs(range_units) + open_units) // (2 * open_units)) / 10000 AS intraday_range_pct,
    volatility_units / 10000 AS volatility_7d,
    (close > ma_7)::INT AS above_ma_7,
    (close > ma_30)::INT AS above_ma_30,
    (volume > 2 * vol_ma_7)::INT AS volume_spike,
    (units * volatility_units * 1645 + 50000000000) // 100000000000 / 100 AS value_at_risk_1d,
    CASE
        WHEN volatility_7d < 1 THEN 'LOW'
        WHEN volatility_7d < 3 THEN 'MODERATE'
        WHEN volatility_7d < 5 THEN 'ELEVATED'
        ELSE 'HIGH'
    END AS risk_tier,
    ['BEARISH', 'NEUTRAL', 'BULLISH'][1 + above_ma_7 + above_ma_30] AS signal
FROM framed
