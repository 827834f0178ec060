-- Genre-by-tier shares of the genres in any tier's top 10 of the wide indicator (DuckDB).
WITH chart_parsed AS (
    SELECT fetch_id, lower(regexp_replace(entity, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS entity,
           page, fetched_at,
           CASE WHEN json_valid(body) AND json_type(body, '$.tracks.track') = 'ARRAY'
                THEN json_extract(body, '$.tracks.track[*]') END AS tracks
    FROM chart_pages
),
latest AS (
    SELECT entity, page, fetch_id, tracks
    FROM chart_parsed
    WHERE tracks IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, page ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
flat AS (
    SELECT entity, page, fetch_id, generate_subscripts(tracks, 1) AS pos, unnest(tracks) AS t
    FROM latest
),
chart AS (
    SELECT entity, page, CAST(pos AS INTEGER) AS pos,
           coalesce(replace(json_extract_string(t, '$.mbid'), '"', ''), '') AS item_id,
           json_extract_string(t, '$.artist.name') AS artist,
           json_extract_string(t, '$.name') AS title,
           fetch_id
    FROM flat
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
keys AS (SELECT DISTINCT item_id, artist, title FROM lookup_parsed),
best AS (
    SELECT item_id, artist, title, names, lookup_id
    FROM lookup_parsed
    WHERE len(names) > 0
    QUALIFY row_number() OVER (PARTITION BY item_id, artist, title ORDER BY fetched_at DESC, lookup_id DESC) = 1
),
catalog AS (
    SELECT k.item_id, k.artist, k.title, coalesce(b.names, ['---']) AS tags, b.lookup_id
    FROM keys k
    LEFT JOIN best b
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
    SELECT line_no,
           list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                    THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
    FROM index_lines
),
kept AS (
    SELECT line_no, lower(f[2]) AS entity, TRY_CAST(f[-1] AS DOUBLE) AS value
    FROM index_fields
    WHERE len(f) >= 3 AND lower(f[2]) <> 'country'
      AND regexp_full_match(replace(f[-1], '.', ''), '[0-9]+')
),
wide AS (
    SELECT entity, arg_max(value, line_no) AS value FROM kept WHERE value IS NOT NULL GROUP BY entity
),
ranked_areas AS (
    SELECT entity, value, row_number() OVER (ORDER BY value, entity) AS rnk, count(*) OVER () AS n
    FROM wide
),
buckets AS (
    SELECT entity, value,
           CAST(least(floor((rnk - 1) / greatest(floor(n / 15), 1)) + 1, 15) AS INTEGER) AS bucket
    FROM ranked_areas
),
ranges AS (SELECT bucket, min(value) AS lo, max(value) AS hi FROM buckets GROUP BY bucket),
vocab AS (
    SELECT DISTINCT genre
    FROM (SELECT regexp_replace(piece, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS genre
          FROM (SELECT unnest(string_split(lower(replace(line, '-', ' ')), '/')) AS piece FROM genre_lines))
    WHERE length(genre) > 0
),
occurrences AS (
    SELECT b.bucket, lower(replace(unnest(e.tags), '-', ' ')) AS norm
    FROM enriched e JOIN buckets b ON b.entity = e.entity
    WHERE e.page <= 9
),
counts AS (
    SELECT bucket, norm AS genre, count(*) AS n
    FROM occurrences
    WHERE norm IN (SELECT genre FROM vocab)
    GROUP BY bucket, norm
),
profile AS (
    SELECT r.bucket, r.lo, r.hi, c.genre, c.n
    FROM ranges r LEFT JOIN counts c ON c.bucket = r.bucket
),
tier_counts AS (
    SELECT CAST(floor((bucket - 1) / 3) + 1 AS INTEGER) AS tier, genre, sum(n) AS n
    FROM profile WHERE genre IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT tier, genre, CAST(n AS BIGINT) AS n, CAST(n AS DOUBLE) * 100 / sum(n) OVER (PARTITION BY tier) AS pct,
           CAST(row_number() OVER (PARTITION BY tier ORDER BY n DESC, genre) AS INTEGER) AS rnk
    FROM tier_counts
),
tier_bounds AS (
    SELECT CAST(floor((bucket - 1) / 3) + 1 AS INTEGER) AS tier, min(lo) AS lo, max(hi) AS hi
    FROM ranges GROUP BY 1
)
SELECT genre,
       coalesce(max(CASE WHEN tier = 1 THEN pct END), 0.0) AS tier_1,
       coalesce(max(CASE WHEN tier = 2 THEN pct END), 0.0) AS tier_2,
       coalesce(max(CASE WHEN tier = 3 THEN pct END), 0.0) AS tier_3,
       coalesce(max(CASE WHEN tier = 4 THEN pct END), 0.0) AS tier_4,
       coalesce(max(CASE WHEN tier = 5 THEN pct END), 0.0) AS tier_5
FROM ranked
WHERE rnk <= 10
GROUP BY genre
