SELECT date, sector, (row_number() OVER (PARTITION BY date, sector ORDER BY abs(price_change_pct) DESC, ticker))::INT AS mover_rank,
    ticker, close, price_change_pct AS return_pct
FROM indicators_of_closes
WHERE price_change_pct IS NOT NULL
QUALIFY mover_rank <= 3
