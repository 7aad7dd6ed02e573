SELECT DISTINCT record_id, rule_name, ticker
FROM (
    SELECT record_id, ticker, unnest([
        if(ticker IS NULL OR timestamp IS NULL OR open + high + low + close + volume IS NULL, 'missing_field', NULL),
        if(len([p FOR p IN [open, high, low, close] IF p <= 0 OR NOT isfinite(p)]) > 0, 'bad_price', NULL),
        if(isfinite(high) AND isfinite(low) AND high < low, 'high_below_low', NULL),
        if(volume <= 0, 'bad_volume', NULL),
        if(ticker <> upper(ticker), 'ticker_case', NULL),
        if(source IS DISTINCT FROM 'demo_feed', 'wrong_source', NULL),
        if(pipeline_version IS NULL, 'no_version', NULL)
    ]) AS rule_name
    FROM raw_quotes
)
WHERE rule_name IS NOT NULL
