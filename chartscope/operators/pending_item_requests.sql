-- Planned track lookups without a usable response, with lookups tried (DuckDB).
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
),
lookup_parsed AS (
    SELECT lookup_id, fetched_at,
           CASE WHEN replace(mbid, '"', '') <> '' THEN replace(mbid, '"', '') END AS item_id,
           CASE WHEN coalesce(replace(mbid, '"', ''), '') = '' THEN artist END AS artist,
           CASE WHEN coalesce(replace(mbid, '"', ''), '') = '' THEN title END AS title,
           CASE WHEN json_valid(body) AND json_type(body, '$.track.toptags.tag') = 'ARRAY'
                THEN list_filter(json_extract_string(body, '$.track.toptags.tag[*].name'), lambda x: x IS NOT NULL)
           END AS names
    FROM track_lookups
)
SELECT p.kind, p.item_id, p.artist, p.title, p.n, coalesce(a.attempts, 0) AS attempts
FROM (SELECT CASE WHEN item_id <> '' THEN 'id' ELSE 'name' END AS kind,
             CASE WHEN item_id <> '' THEN item_id END AS item_id,
             CASE WHEN item_id = '' THEN artist END AS artist,
             CASE WHEN item_id = '' THEN title END AS title, count(*) AS n
      FROM chart WHERE page <= 9 GROUP BY 1, 2, 3, 4) p
LEFT JOIN (SELECT item_id, artist, title, count(DISTINCT lookup_id) AS attempts
           FROM lookup_parsed GROUP BY 1, 2, 3) a
  ON a.item_id IS NOT DISTINCT FROM p.item_id AND a.artist IS NOT DISTINCT FROM p.artist
 AND a.title IS NOT DISTINCT FROM p.title
WHERE NOT EXISTS (SELECT 1 FROM lookup_parsed u WHERE len(u.names) > 0
                  AND u.item_id IS NOT DISTINCT FROM p.item_id AND u.artist IS NOT DISTINCT FROM p.artist
                  AND u.title IS NOT DISTINCT FROM p.title)
