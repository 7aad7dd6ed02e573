-- {source} with canonical ticker and sector, the parsed instant, and the verdict of the checks.
SELECT *,
    coalesce(
        ticker <> '' AND timestamp IS NOT NULL AND open > 0 AND close > 0 AND volume > 0
        AND isfinite(open) AND isfinite(close)
        AND isfinite(coalesce(high, 0)) AND isfinite(coalesce(low, 0)),
        false
    ) AS is_valid
FROM (
    SELECT * REPLACE (
        upper(trim(ticker, ' ')) AS ticker,
        timezone('UTC', arrived_at) AS arrived_at,
        CASE
            WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                THEN TRY_CAST(timestamp AS TIMESTAMP)
            WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)')
                THEN timezone('UTC', TRY_CAST(timestamp AS TIMESTAMPTZ))
        END AS timestamp,
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(sector, ' ')], ' ') AS sector
    )
    FROM {source}
)
