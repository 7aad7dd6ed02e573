SELECT ticker, bar_time::DATE AS date, arg_min(open, bar_time) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, bar_time) AS close, sum(volume)::BIGINT AS volume, count(*) AS bars,
    sum(close * volume) / nullif(sum(volume), 0) AS vwap
FROM sound_of_minute_bars
GROUP BY ALL
