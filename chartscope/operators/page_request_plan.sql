-- Pages 1 to 9 of every area with a wide indicator value (DuckDB).
WITH index_fields AS (
    SELECT line_no, list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                    THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
    FROM index_lines
),
wide AS (
    SELECT entity, arg_max(value, line_no) AS value, max(line_no) AS line_no
    FROM (SELECT line_no, lower(f[2]) AS entity, TRY_CAST(f[-1] AS DOUBLE) AS value
          FROM index_fields
          WHERE len(f) >= 3 AND lower(f[2]) <> 'country'
            AND regexp_full_match(replace(f[-1], '.', ''), '[0-9]+'))
    WHERE value IS NOT NULL
    GROUP BY entity
)
SELECT entity, CAST(unnest(range(1, 10)) AS INTEGER) AS page FROM wide
