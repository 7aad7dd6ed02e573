WITH kept AS (
    SELECT upper(trim(ticker, ' ')) AS symbol, fetched_at, industry,
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(sector, ' ')], ' ') AS sector
    FROM company_info
    WHERE symbol <> '' AND sector IS NOT NULL AND industry IS NOT NULL
    QUALIFY info_id = max(info_id) OVER (PARTITION BY symbol, fetched_at)
), runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY symbol ORDER BY fetched_at)
        - row_number() OVER (PARTITION BY symbol, sector, industry ORDER BY fetched_at) AS run
    FROM kept
)
SELECT symbol AS ticker, timezone('UTC', min(fetched_at)) AS valid_from,
    lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS valid_to,
    sector, industry, count(*) AS snapshots, valid_to IS NULL AS is_current
FROM runs
GROUP BY symbol, sector, industry, run
