-- Bounds, width and size of each panel-rate bucket (DuckDB).
WITH panel_fields AS (
    SELECT line_no, list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                    THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
    FROM panel_lines
),
panel AS (
    SELECT entity, arg_max(value, line_no) AS value, max(line_no) AS line_no
    FROM (SELECT line_no, lower(f[1]) AS entity, coalesce(f[2], '') AS code, f[3] AS period,
                 CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(f[4] AS DOUBLE) END AS value
          FROM panel_fields WHERE len(f) >= 4)
    WHERE period = '2017' AND code <> '' AND isfinite(value)
    GROUP BY entity
),
buckets AS (
    SELECT entity, value, rnk,
           CAST(least(floor((rnk - 1) / greatest(floor(n / 15), 1)) + 1, 15) AS INTEGER) AS bucket
    FROM (SELECT entity, value, row_number() OVER (ORDER BY value, entity) AS rnk, count(*) OVER () AS n
          FROM panel)
)
SELECT bucket, min(value) AS lo, max(value) AS hi, max(value) - min(value) AS width, count(*) AS entities
FROM buckets GROUP BY bucket
