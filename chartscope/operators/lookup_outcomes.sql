-- Lookups and distinct request keys per lookup outcome (DuckDB).
WITH outcomes AS (
    SELECT lookup_id,
           CASE WHEN replace(mbid, '"', '') <> '' THEN replace(mbid, '"', '') END AS item_id,
           CASE WHEN coalesce(replace(mbid, '"', ''), '') = '' THEN artist END AS artist,
           CASE WHEN coalesce(replace(mbid, '"', ''), '') = '' THEN title END AS title,
           CASE WHEN body IS NULL OR trim(body, E' \t\r\n') = '' THEN 'empty'
                WHEN NOT json_valid(body) THEN 'not_json'
                WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'error') THEN 'error'
                WHEN coalesce(json_type(body, '$.track'), '') <> 'OBJECT' THEN 'no_track'
                WHEN coalesce(json_type(body, '$.track.toptags.tag'), 'NULL') = 'NULL' THEN 'no_toptags'
                WHEN json_type(body, '$.track.toptags.tag') <> 'ARRAY' THEN 'bad_tags'
                WHEN len(list_filter(json_extract_string(body, '$.track.toptags.tag[*].name'),
                                     lambda x: x IS NOT NULL)) = 0 THEN 'no_tags'
                ELSE 'usable' END AS outcome
    FROM track_lookups
)
SELECT outcome, count(DISTINCT lookup_id) AS lookups,
       count(DISTINCT {'item_id': item_id, 'artist': artist, 'title': title}) AS keys
FROM outcomes GROUP BY outcome
