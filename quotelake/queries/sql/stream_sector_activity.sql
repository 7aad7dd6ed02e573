SELECT sector, time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(back) AS window_start, count(*) AS quotes,
    count(DISTINCT ticker) AS tickers, sum(volume)::BIGINT AS total_volume, sum(close * volume) AS turnover
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM timely_quotes)
GROUP BY ALL
