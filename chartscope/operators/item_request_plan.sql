-- Distinct request keys of the first nine chart pages with how many rows ask (DuckDB).
WITH chart_parsed AS (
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
SELECT CASE WHEN item_id <> '' THEN 'id' ELSE 'name' END AS kind,
       CASE WHEN item_id <> '' THEN item_id END AS item_id,
       CASE WHEN item_id = '' THEN artist END AS artist,
       CASE WHEN item_id = '' THEN title END AS title,
       count(*) AS n
FROM chart WHERE page <= 9 GROUP BY 1, 2, 3, 4
