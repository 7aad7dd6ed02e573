WITH latest AS (
    SELECT upper(trim(ticker, ' ')) AS symbol,
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(coalesce(sector, 'Unknown'), ' ')], ' ') AS sector,
        if(isfinite(trailing_pe) AND trailing_pe > 0, trailing_pe, NULL) AS pe_ratio,
        if(market_cap > 0, market_cap, NULL) AS cap
    FROM company_info
    WHERE symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, info_id DESC) = 1
)
SELECT symbol AS ticker, sector, pe_ratio, median(pe_ratio) OVER peers AS sector_median_pe,
    if(pe_ratio IS NULL, NULL, rank() OVER (peers ORDER BY pe_ratio NULLS LAST))::INT AS pe_rank,
    cap / sum(cap) OVER peers AS cap_share
FROM latest
WINDOW peers AS (PARTITION BY sector)
