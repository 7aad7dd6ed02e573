WITH with_bar AS (
    SELECT p.poll_id, p.ticker, p.polled_at, b.open, b.high, b.low, b.close, b.volume
    FROM polls p
    JOIN minute_bars b ON upper(trim(b.ticker, ' ')) = upper(trim(p.ticker, ' ')) AND b.bar_time <= p.polled_at
        AND timezone('UTC', b.bar_time)::DATE = timezone('UTC', p.polled_at)::DATE
    QUALIFY row_number() OVER (PARTITION BY p.poll_id ORDER BY b.bar_time DESC, b.bar_id DESC) = 1
), records AS (
    SELECT p.poll_id, p.ticker, timezone('UTC', p.polled_at) AS timestamp,
        round_even((COLUMNS('^(open|high|low|close)$')::DECIMAL(30, 12) * 100)::DOUBLE, 0) / 100 AS '\1',
        p.volume,
        coalesce(c.market_cap, 0) AS market_cap,
        if(isfinite(c.trailing_pe), c.trailing_pe, 0) AS pe_ratio,
        coalesce(c.sector, 'Unknown') AS sector,
        coalesce(c.industry, 'Unknown') AS industry,
        if(isfinite(c.fifty_two_week_high), c.fifty_two_week_high, 0) AS fifty_two_week_high,
        if(isfinite(c.fifty_two_week_low), c.fifty_two_week_low, 0) AS fifty_two_week_low,
        if(isfinite(c.fifty_day_average), c.fifty_day_average, 0) AS moving_avg_50,
        if(isfinite(c.two_hundred_day_average), c.two_hundred_day_average, 0) AS moving_avg_200
    FROM with_bar p
    LEFT JOIN company_info c ON upper(trim(c.ticker, ' ')) = upper(trim(p.ticker, ' ')) AND c.fetched_at <= p.polled_at
    WHERE isfinite(p.open + p.high + p.low + p.close + p.volume)
    QUALIFY row_number() OVER (PARTITION BY p.poll_id ORDER BY c.fetched_at DESC, c.info_id DESC) = 1
)
SELECT *, 'demo_feed' AS source, '1.0.0' AS pipeline_version,
    nullif(close, 0) > nullif(moving_avg_50, 0) AS above_50ma,
    CASE WHEN nullif(fifty_two_week_high, 0) > nullif(fifty_two_week_low, 0) THEN round_even(
        round(1e6 * (close - fifty_two_week_low)) * 10000 / round(1e6 * (fifty_two_week_high - fifty_two_week_low)), 0
    ) / 100 END AS position_in_52w_range
FROM records
