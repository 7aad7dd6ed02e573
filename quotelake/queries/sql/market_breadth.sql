SELECT date, scope, sector, count(*) FILTER (close > previous_close) AS advancers,
    count(*) FILTER (close < previous_close) AS decliners, count(*) FILTER (close = previous_close) AS unchanged,
    (sum(advancers - decliners) OVER (PARTITION BY scope, sector ORDER BY date))::BIGINT AS advance_decline_line
FROM (
    SELECT *, 'sector' AS scope FROM daily_returns
    UNION ALL
    SELECT * REPLACE (NULL AS sector), 'market' FROM daily_returns
)
GROUP BY date, scope, sector
