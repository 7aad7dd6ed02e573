-- The last revision of each bar in {source}, if its prices and volume are usable.
SELECT * REPLACE (timezone('UTC', bar_time) AS bar_time)
FROM (SELECT * FROM {source} QUALIFY bar_id = max(bar_id) OVER (PARTITION BY ticker, bar_time))
WHERE isfinite(open + high + low + close) AND least(open, high, low, close) > 0 AND volume >= 0
