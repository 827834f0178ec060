-- Chart rows of the first nine pages with their area's wide-indicator bucket (DuckDB).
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
),
catalog AS (
    SELECT k.item_id, k.artist, k.title, coalesce(b.names, ['---']) AS tags, b.lookup_id
    FROM (SELECT DISTINCT item_id, artist, title FROM lookup_parsed) k
    LEFT JOIN (SELECT item_id, artist, title, names, lookup_id FROM lookup_parsed WHERE len(names) > 0
               QUALIFY row_number() OVER (PARTITION BY item_id, artist, title
                                          ORDER BY fetched_at DESC, lookup_id DESC) = 1) b
      ON k.item_id IS NOT DISTINCT FROM b.item_id AND k.artist IS NOT DISTINCT FROM b.artist
     AND k.title IS NOT DISTINCT FROM b.title
),
enriched AS (
    SELECT c.entity, c.page, c.pos, c.item_id, c.artist, c.title, coalesce(i.tags, ['---']) AS tags
    FROM chart c LEFT JOIN catalog i ON i.item_id = c.item_id
    WHERE c.item_id <> ''
    UNION ALL
    SELECT c.entity, c.page, c.pos, c.item_id, c.artist, c.title, coalesce(n.tags, ['---']) AS tags
    FROM chart c LEFT JOIN catalog n ON n.item_id IS NULL AND n.artist IS NOT DISTINCT FROM c.artist AND n.title IS NOT DISTINCT FROM c.title
    WHERE c.item_id = ''
),
index_fields AS (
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
SELECT e.entity, e.page, e.pos, b.bucket, e.tags
FROM enriched e JOIN buckets b ON b.entity = e.entity WHERE e.page <= 9
