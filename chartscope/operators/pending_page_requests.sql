-- Planned pages without a valid fetch, with fetches tried (DuckDB).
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
chart_parsed AS (
    SELECT fetch_id, lower(regexp_replace(entity, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS entity,
           page, fetched_at,
           CASE WHEN json_valid(body) AND json_type(body, '$.tracks.track') = 'ARRAY'
                THEN json_extract(body, '$.tracks.track[*]') END AS tracks
    FROM chart_pages
)
SELECT p.entity, p.page, coalesce(a.attempts, 0) AS attempts
FROM (SELECT entity, CAST(unnest(range(1, 10)) AS INTEGER) AS page FROM wide) p
LEFT JOIN (SELECT entity, page, count(DISTINCT fetch_id) AS attempts FROM chart_parsed GROUP BY 1, 2) a
  ON a.entity = p.entity AND a.page = p.page
WHERE NOT EXISTS (SELECT 1 FROM chart_parsed v WHERE v.tracks IS NOT NULL AND v.entity = p.entity AND v.page = p.page)
