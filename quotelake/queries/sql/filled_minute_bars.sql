SELECT grid.ticker, grid.tick AS bar_time, bars.close, if(grid.tick = bars.bar_time, bars.volume, 0) AS volume,
    grid.tick <> bars.bar_time AS is_filled
FROM (
    SELECT ticker, unnest(generate_series(min(bar_time), max(bar_time), INTERVAL 1 MINUTE)) AS tick
    FROM sound_of_aligned_bars
    GROUP BY ticker, bar_time::DATE
) grid
ASOF JOIN sound_of_aligned_bars bars ON bars.ticker = grid.ticker AND bars.bar_time <= grid.tick
