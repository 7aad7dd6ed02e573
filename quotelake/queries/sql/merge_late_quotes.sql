SELECT ticker, timestamp, if(stored.close IS NULL, 'INSERT', 'UPDATE') AS action,
    stored.ma_30 AS old_ma_30, merged.ma_30 AS new_ma_30,
    stored.volatility_7d AS old_volatility_7d, merged.volatility_7d AS new_volatility_7d
FROM curated merged
LEFT JOIN indicators_of_prompt_quotes stored USING (ticker, timestamp)
WHERE old_ma_30 IS DISTINCT FROM new_ma_30 OR old_volatility_7d IS DISTINCT FROM new_volatility_7d
