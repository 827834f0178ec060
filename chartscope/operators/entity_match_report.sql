-- Area names on one side only of the indicator-chart match (DuckDB).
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
),
chart AS (
    SELECT entity, page, CAST(pos AS INTEGER) AS pos,
           coalesce(replace(json_extract_string(t, '$.mbid'), '"', ''), '') AS item_id,
           json_extract_string(t, '$.artist.name') AS artist,
           json_extract_string(t, '$.name') AS title,
           fetch_id
    FROM (SELECT entity, page, fetch_id, generate_subscripts(tracks, 1) AS pos, unnest(tracks) AS t
          FROM (SELECT entity, page, fetch_id, tracks FROM chart_parsed WHERE tracks IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY entity, page ORDER BY fetched_at DESC, fetch_id DESC) = 1))
)
SELECT entity, 'no_charts' AS side FROM wide
WHERE entity NOT IN (SELECT entity FROM chart WHERE page <= 9)
UNION ALL
SELECT DISTINCT entity, 'no_value' AS side FROM chart
WHERE page <= 9 AND entity NOT IN (SELECT entity FROM wide)
