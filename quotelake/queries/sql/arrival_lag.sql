WITH days AS (
    SELECT arrived_at::DATE AS arrival_date, count(*) AS records,
        list_sort(list((epoch_us(arrived_at) - epoch_us(timestamp)) / 1e6)) AS lags
    FROM (SELECT DISTINCT record_id, arrived_at, timestamp FROM standardized_of_raw_quotes WHERE timestamp IS NOT NULL)
    GROUP BY ALL
)
SELECT arrival_date, records, lags[(records + 1) // 2] AS median_lag, lags[(95 * records + 99) // 100] AS p95_lag,
    lags[(99 * records + 99) // 100] AS p99_lag, lags[records] AS max_lag,
    len([lag FOR lag IN lags IF lag > 3600]) AS over_hour, len([lag FOR lag IN lags IF lag > 86400]) AS over_day
FROM days
