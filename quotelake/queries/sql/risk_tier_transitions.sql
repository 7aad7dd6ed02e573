SELECT sector, from_tier, risk_tier AS to_tier, count(*) AS transitions,
    transitions / sum(transitions) OVER (PARTITION BY sector, from_tier) AS probability
FROM (
    SELECT *, lag(risk_tier) OVER (PARTITION BY ticker ORDER BY timestamp) AS from_tier
    FROM curated
    WHERE volatility_7d IS NOT NULL
)
WHERE from_tier IS NOT NULL
GROUP BY sector, from_tier, risk_tier
