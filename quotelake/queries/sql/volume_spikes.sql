SELECT ticker, timestamp, close, volume, vol_ma_7,
    (2000 * volume::HUGEINT + vol_ma_7::HUGEINT) // (2 * vol_ma_7::HUGEINT) / 10 AS volume_vs_avg_pct, price_change_pct
FROM curated
WHERE year = 2026 AND volume > 2 * vol_ma_7
ORDER BY volume_vs_avg_pct DESC, ticker, timestamp
LIMIT 20
