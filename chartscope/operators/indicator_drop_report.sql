-- Dropped lines of the wide export by reason (DuckDB).
WITH index_fields AS (
    SELECT line_no, list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                    THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
    FROM index_lines
)
SELECT reason, count(*) AS lines FROM (
    SELECT CASE WHEN len(f) < 3 THEN 'short_line'
                WHEN lower(f[2]) = 'country' THEN 'header'
                WHEN NOT regexp_full_match(replace(f[-1], '.', ''), '[0-9]+') OR TRY_CAST(f[-1] AS DOUBLE) IS NULL
                THEN 'not_numeric' END AS reason
    FROM index_fields)
WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'superseded', count(*) - count(DISTINCT lower(f[2])) FROM index_fields
WHERE len(f) >= 3 AND lower(f[2]) <> 'country' AND regexp_full_match(replace(f[-1], '.', ''), '[0-9]+')
  AND TRY_CAST(f[-1] AS DOUBLE) IS NOT NULL
