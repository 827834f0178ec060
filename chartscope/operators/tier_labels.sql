-- Legend labels naming each wide-indicator tier's value range (DuckDB).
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
),
buckets AS (
    SELECT entity, value, rnk,
           CAST(least(floor((rnk - 1) / greatest(floor(n / 15), 1)) + 1, 15) AS INTEGER) AS bucket
    FROM (SELECT entity, value, row_number() OVER (ORDER BY value, entity) AS rnk, count(*) OVER () AS n
          FROM wide)
)
SELECT tier, 'Group ' || tier || ': range ' || regexp_replace(regexp_replace(CAST(round(CAST(CAST(lo AS VARCHAR) AS DECIMAL(38, 18)), 3) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') || '-' || regexp_replace(regexp_replace(CAST(round(CAST(CAST(hi AS VARCHAR) AS DECIMAL(38, 18)), 3) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS label
FROM (SELECT CAST(floor((bucket - 1) / 3) + 1 AS INTEGER) AS tier, min(value) AS lo, max(value) AS hi
      FROM buckets GROUP BY 1)
