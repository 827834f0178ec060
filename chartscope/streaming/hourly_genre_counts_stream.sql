-- Genre occurrences per hour of fetch time over every valid fetch of the first nine pages (DuckDB).
WITH lookup_parsed AS (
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
vocab AS (
    SELECT DISTINCT genre
    FROM (SELECT regexp_replace(piece, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS genre
          FROM (SELECT unnest(string_split(lower(replace(line, '-', ' ')), '/')) AS piece FROM genre_lines))
    WHERE length(genre) > 0
),
fetches AS (
    SELECT fetch_id, any_value(date_trunc('hour', CAST(fetched_at AS TIMESTAMP))) AS window_start,
           any_value(json_extract(body, '$.tracks.track[*]')) AS tracks
    FROM (SELECT fetch_id, fetched_at, page, CASE WHEN json_valid(body) THEN body END AS body FROM chart_pages)
    WHERE page <= 9 AND json_type(body, '$.tracks.track') = 'ARRAY'
    GROUP BY fetch_id
),
track_rows AS (
    SELECT window_start,
           coalesce(replace(json_extract_string(t, '$.mbid'), '"', ''), '') AS item_id,
           json_extract_string(t, '$.artist.name') AS artist, json_extract_string(t, '$.name') AS title
    FROM (SELECT window_start, unnest(tracks) AS t FROM fetches)
),
tagged AS (
    SELECT r.window_start, c.tags FROM track_rows r JOIN catalog c ON c.item_id = r.item_id WHERE r.item_id <> ''
    UNION ALL
    SELECT r.window_start, c.tags FROM track_rows r
    JOIN catalog c ON c.item_id IS NULL AND c.artist IS NOT DISTINCT FROM r.artist AND c.title IS NOT DISTINCT FROM r.title
    WHERE r.item_id = ''
)
SELECT window_start, norm AS genre, count(*) AS n
FROM (SELECT window_start, lower(replace(unnest(tags), '-', ' ')) AS norm FROM tagged)
WHERE norm IN (SELECT genre FROM vocab)
GROUP BY 1, 2
