-- Wide-indicator areas ranked and cut into runs of ceil(n/15) (DuckDB).
WITH fields AS (
    SELECT line_no,
           list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                    THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
    FROM index_lines
),
kept AS (
    SELECT line_no, lower(f[2]) AS entity, TRY_CAST(f[-1] AS DOUBLE) AS value
    FROM fields
    WHERE len(f) >= 3 AND lower(f[2]) <> 'country'
      AND regexp_full_match(replace(f[-1], '.', ''), '[0-9]+')
),
wide AS (
    SELECT entity, arg_max(value, line_no) AS value FROM kept WHERE value IS NOT NULL GROUP BY entity
),
ranked AS (
    SELECT entity, value, row_number() OVER (ORDER BY value, entity) AS rnk, count(*) OVER () AS n
    FROM wide
)
SELECT entity, value, rnk,
       CAST(least(floor((rnk - 1) / greatest(ceil(n / 15), 1)) + 1, 15) AS INTEGER) AS bucket
FROM ranked
