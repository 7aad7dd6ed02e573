SELECT * REPLACE (date_trunc('minute', bar_time) AS bar_time) FROM minute_bars
