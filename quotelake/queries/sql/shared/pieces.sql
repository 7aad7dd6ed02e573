-- The objects and fragments of the raw files. The pattern follows objects three levels deep.
WITH lines AS (
    SELECT file_path, delivered_at, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_number
    FROM (SELECT *, string_split(body, chr(10)) AS parts FROM raw_files)
), candidates AS (
    SELECT file_path, delivered_at, line_number, unnest(parts) AS text, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(
            line, replace('\{(?:@|\{(?:@|\{(?:@)*\})*\})*\}|[^ \t\r].*', '@', '[^{}"]|"(?:[^"\\]|\\.)*"')
        ) AS parts
        FROM lines
    )
), kept AS (
    SELECT *, CASE WHEN starts_with(text, '{') THEN TRY_CAST(text AS JSON) END AS document
    FROM candidates
    QUALIFY count(*) FILTER (document IS NULL) OVER (
        PARTITION BY file_path, line_number ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0
)
SELECT *,
    (row_number() OVER (PARTITION BY file_path ORDER BY line_number, place))::INT AS position,
    row_number() OVER (ORDER BY file_path, line_number, place) AS record_id,
    NULL::TIMESTAMPTZ AS arrived_at
FROM kept
