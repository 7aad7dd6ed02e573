WITH RECURSIVE links AS (
    SELECT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there FROM pairs WHERE correlation >= 0.6
), reached (ticker, other) AS (
    SELECT ticker, ticker FROM members
    UNION
    SELECT ticker, there FROM reached JOIN links ON here = other
)
SELECT ticker, min(other) AS group_ticker, count(DISTINCT other) AS group_size FROM reached GROUP BY ALL
