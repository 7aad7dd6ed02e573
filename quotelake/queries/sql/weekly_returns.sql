WITH weeks AS (
    SELECT ticker, isoyear(date)::INT AS iso_year, week(date)::INT AS week_of_year,
        arg_min(close, timestamp) AS week_open, arg_max(close, timestamp) AS week_close,
        min(close) AS week_low, max(close) AS week_high, sum(volume)::BIGINT AS total_volume, count(*) AS quotes,
        arg_min(units, timestamp) AS base, arg_max(units, timestamp) - arg_min(units, timestamp) AS gain
    FROM curated
    GROUP BY ALL
)
SELECT * EXCLUDE (base, gain), sign(gain) * ((2000000 * abs(gain) + base) // (2 * base)) / 10000 AS week_return_pct
FROM weeks
