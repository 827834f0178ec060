-- Each coded area's most recent year with a value (DuckDB).
WITH fields AS (
    SELECT line_no,
           list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                    THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
    FROM panel_lines
),
parsed AS (
    SELECT line_no, lower(f[1]) AS entity, coalesce(f[2], '') AS code, f[3] AS period,
           CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(f[4] AS DOUBLE) END AS value
    FROM fields
    WHERE len(f) >= 4
)
SELECT entity, period, value
FROM parsed
WHERE code <> '' AND regexp_full_match(period, '[0-9]{4}') AND isfinite(value)
QUALIFY row_number() OVER (PARTITION BY entity ORDER BY period DESC, line_no DESC) = 1
