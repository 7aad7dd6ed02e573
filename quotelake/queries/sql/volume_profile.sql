SELECT dayofweek(date)::INT + 1 AS day_of_week, hour(timestamp)::INT AS hour, count(*) AS quotes,
    count(DISTINCT ticker) AS tickers, sum(volume_spike)::BIGINT AS spikes, avg(volume) AS avg_volume,
    avg(intraday_range_pct) AS avg_range_pct, median(volume) AS median_volume
FROM curated
GROUP BY ALL
