-- Track lookups whose response gives no usable tags, once per lookup, with the reason (DuckDB).
WITH outcomes AS (
    SELECT lookup_id, mbid, artist, title, status, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
           CASE WHEN body IS NULL OR trim(body, E' \t\r\n') = '' THEN 'empty'
                WHEN NOT json_valid(body) THEN 'not_json'
                WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'error') THEN 'error'
                WHEN coalesce(json_type(body, '$.track'), '') <> 'OBJECT' THEN 'no_track'
                WHEN coalesce(json_type(body, '$.track.toptags.tag'), 'NULL') = 'NULL' THEN 'no_toptags'
                WHEN json_type(body, '$.track.toptags.tag') <> 'ARRAY' THEN 'bad_tags'
                WHEN len(list_filter(json_extract_string(body, '$.track.toptags.tag[*].name'),
                                     lambda x: x IS NOT NULL)) = 0 THEN 'no_tags'
           END AS reason
    FROM track_lookups
)
SELECT lookup_id, any_value(mbid) AS mbid, any_value(artist) AS artist, any_value(title) AS title,
       any_value(status) AS status, any_value(fetched_at) AS fetched_at, any_value(reason) AS reason
FROM outcomes WHERE reason IS NOT NULL GROUP BY lookup_id
