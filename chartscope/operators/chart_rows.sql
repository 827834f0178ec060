-- One row per charted track of the latest valid fetch of every area page (DuckDB).
WITH parsed AS (
    SELECT fetch_id, lower(regexp_replace(entity, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS entity,
           page, fetched_at,
           CASE WHEN json_valid(body) AND json_type(body, '$.tracks.track') = 'ARRAY'
                THEN json_extract(body, '$.tracks.track[*]') END AS tracks
    FROM chart_pages
),
latest AS (
    SELECT entity, page, fetch_id, tracks
    FROM parsed
    WHERE tracks IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, page ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
flat AS (
    SELECT entity, page, fetch_id, generate_subscripts(tracks, 1) AS pos, unnest(tracks) AS t
    FROM latest
)
SELECT entity, page, CAST(pos AS INTEGER) AS pos,
       coalesce(replace(json_extract_string(t, '$.mbid'), '"', ''), '') AS item_id,
       json_extract_string(t, '$.artist.name') AS artist,
       json_extract_string(t, '$.name') AS title,
       fetch_id
FROM flat
