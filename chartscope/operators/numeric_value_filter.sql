-- Wide indicator lines whose last field, without dots, is a run of ASCII digits (DuckDB).
WITH fields AS (
    SELECT line_no,
           list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                    THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
    FROM index_lines
)
SELECT line_no, f[2] AS entity, f[-1] AS value_text, CAST(len(f) AS INTEGER) AS n_fields
FROM fields
WHERE len(f) >= 2 AND regexp_full_match(replace(f[-1], '.', ''), '[0-9]+')
