-- The tag catalog: per request key, the tags of the latest usable lookup, else ['---'] (DuckDB).
WITH parsed AS (
    SELECT lookup_id, fetched_at,
           CASE WHEN replace(mbid, '"', '') <> '' THEN replace(mbid, '"', '') END AS item_id,
           CASE WHEN coalesce(replace(mbid, '"', ''), '') = '' THEN artist END AS artist,
           CASE WHEN coalesce(replace(mbid, '"', ''), '') = '' THEN title END AS title,
           CASE WHEN json_valid(body) AND json_type(body, '$.track.toptags.tag') = 'ARRAY'
                THEN list_filter(json_extract_string(body, '$.track.toptags.tag[*].name'), lambda x: x IS NOT NULL)
           END AS names
    FROM track_lookups
),
keys AS (SELECT DISTINCT item_id, artist, title FROM parsed),
best AS (
    SELECT item_id, artist, title, names, lookup_id
    FROM parsed
    WHERE len(names) > 0
    QUALIFY row_number() OVER (PARTITION BY item_id, artist, title ORDER BY fetched_at DESC, lookup_id DESC) = 1
)
SELECT k.item_id, k.artist, k.title, coalesce(b.names, ['---']) AS tags, b.lookup_id
FROM keys k
LEFT JOIN best b
  ON k.item_id IS NOT DISTINCT FROM b.item_id AND k.artist IS NOT DISTINCT FROM b.artist
 AND k.title IS NOT DISTINCT FROM b.title
