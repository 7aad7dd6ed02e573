WITH answered AS (
    SELECT p.watchlist_id, timezone('UTC', p.polled_at)::DATE AS date, b.bar_id,
        coalesce(trim(p.ticker, ' '), '') <> '' AS is_named,
        coalesce(isfinite(b.open + b.high + b.low + b.close + b.volume), false) AS is_whole
    FROM polls p
    LEFT JOIN minute_bars b ON upper(trim(b.ticker, ' ')) = upper(trim(p.ticker, ' '))
        AND timezone('UTC', b.bar_time)::DATE = timezone('UTC', p.polled_at)::DATE
        AND b.bar_time <= p.polled_at
    QUALIFY row_number() OVER (PARTITION BY p.poll_id ORDER BY b.bar_time DESC, b.bar_id DESC) = 1
)
SELECT watchlist_id, date, count(*) AS polls,
    count(*) FILTER (is_whole) AS quoted,
    count(*) FILTER (bar_id IS NULL AND NOT is_named) AS no_ticker,
    count(*) FILTER (bar_id IS NULL AND is_named) AS no_bar,
    count(bar_id) FILTER (NOT is_whole) AS bad_bar
FROM answered
GROUP BY ALL
