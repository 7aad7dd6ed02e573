WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY timestamp) AS place FROM curated)
SELECT earlier.signal, earlier.volume_spike, horizon, count(*) AS cases,
    count(*) FILTER (later.close > earlier.close) AS rises, avg(later.close / earlier.close - 1) AS avg_return
FROM (SELECT *, unnest([1, 7, 30]) AS horizon FROM numbered) earlier
JOIN numbered later ON later.ticker = earlier.ticker AND later.place = earlier.place + horizon
GROUP BY ALL
