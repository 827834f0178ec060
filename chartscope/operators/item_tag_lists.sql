-- Ordered tag names of every distinct lookup, or ['---'] (DuckDB).
WITH lookup_parsed AS (
    SELECT lookup_id, fetched_at,
           CASE WHEN replace(mbid, '"', '') <> '' THEN replace(mbid, '"', '') END AS item_id,
           CASE WHEN coalesce(replace(mbid, '"', ''), '') = '' THEN artist END AS artist,
           CASE WHEN coalesce(replace(mbid, '"', ''), '') = '' THEN title END AS title,
           CASE WHEN json_valid(body) AND json_type(body, '$.track.toptags.tag') = 'ARRAY'
                THEN list_filter(json_extract_string(body, '$.track.toptags.tag[*].name'), lambda x: x IS NOT NULL)
           END AS names
    FROM track_lookups
)
SELECT lookup_id, any_value(CASE WHEN len(names) > 0 THEN names ELSE ['---'] END) AS tags
FROM lookup_parsed GROUP BY lookup_id
