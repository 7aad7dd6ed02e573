WITH moves AS (
    SELECT ticker, date, close, lag(close) OVER days AS previous, lag(ma_7 > ma_30) OVER days AS held
    FROM indicators_of_closes
    WINDOW days AS (PARTITION BY ticker ORDER BY date)
    QUALIFY previous IS NOT NULL
), stretches AS (
    SELECT ticker, held, count(*) AS days, product(1 + (close / previous - 1)) AS growth,
        arg_max(close, date) > arg_min(previous, date) AS rose
    FROM (SELECT *, count_if(NOT held) OVER (PARTITION BY ticker ORDER BY date) AS pauses FROM moves)
    GROUP BY ticker, held, pauses
)
SELECT ticker, sum(days)::BIGINT AS return_days, sum(days * held::INT)::BIGINT AS held_days,
    count(*) FILTER (held) AS trades, count(*) FILTER (held AND rose) AS winning_trades,
    product(if(held, growth, 1)) AS strategy_growth, product(growth) AS hold_growth
FROM stretches
GROUP BY ticker
