SELECT DISTINCT watchlist_id, upper(trim(ticker, ' ')) AS ticker FROM watchlists WHERE trim(ticker, ' ') <> ''
