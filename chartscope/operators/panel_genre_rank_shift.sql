-- Rank and share of each genre in the lowest and highest panel-rate tier (DuckDB).
WITH panel_fields AS (
    SELECT line_no, list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                    THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
    FROM panel_lines
),
panel AS (
    SELECT entity, arg_max(value, line_no) AS value, max(line_no) AS line_no
    FROM (SELECT line_no, lower(f[1]) AS entity, coalesce(f[2], '') AS code, f[3] AS period,
                 CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(f[4] AS DOUBLE) END AS value
          FROM panel_fields WHERE len(f) >= 4)
    WHERE period = '2017' AND code <> '' AND isfinite(value)
    GROUP BY entity
),
buckets AS (
    SELECT entity, value, rnk,
           CAST(least(floor((rnk - 1) / greatest(floor(n / 15), 1)) + 1, 15) AS INTEGER) AS bucket
    FROM (SELECT entity, value, row_number() OVER (ORDER BY value, entity) AS rnk, count(*) OVER () AS n
          FROM panel)
),
chart_parsed AS (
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
occ AS (
    SELECT entity, page, pos, CAST(tag_pos AS INTEGER) AS tag_pos, tag, lower(replace(tag, '-', ' ')) AS norm
    FROM (SELECT entity, page, pos, generate_subscripts(tags, 1) AS tag_pos, unnest(tags) AS tag
          FROM enriched WHERE page <= 9)
),
vocab AS (
    SELECT DISTINCT genre
    FROM (SELECT regexp_replace(piece, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS genre
          FROM (SELECT unnest(string_split(lower(replace(line, '-', ' ')), '/')) AS piece FROM genre_lines))
    WHERE length(genre) > 0
),
profile AS (
    SELECT r.bucket, r.lo, r.hi, c.genre, c.n
    FROM (SELECT bucket, min(value) AS lo, max(value) AS hi FROM buckets GROUP BY bucket) r
    LEFT JOIN (SELECT b.bucket, o.norm AS genre, count(*) AS n
               FROM occ o JOIN buckets b ON b.entity = o.entity
               WHERE o.norm IN (SELECT genre FROM vocab)
               GROUP BY b.bucket, o.norm) c
      ON c.bucket = r.bucket
),
tier_counts AS (
    SELECT CAST(floor((bucket - 1) / 3) + 1 AS INTEGER) AS tier, genre, CAST(sum(n) AS BIGINT) AS n
    FROM profile WHERE genre IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT tier, genre, n, CAST(n AS DOUBLE) * 100 / sum(n) OVER (PARTITION BY tier) AS pct,
           CAST(row_number() OVER (PARTITION BY tier ORDER BY n DESC, genre) AS INTEGER) AS rnk
    FROM tier_counts
)
SELECT coalesce(l.genre, h.genre) AS genre, l.rnk AS rnk_low, l.pct AS pct_low, h.rnk AS rnk_high,
       h.pct AS pct_high, CAST(l.rnk - h.rnk AS INTEGER) AS shift
FROM (SELECT * FROM ranked WHERE tier = 1) l
FULL OUTER JOIN (SELECT * FROM ranked WHERE tier = (SELECT max(tier) FROM ranked)) h ON l.genre = h.genre
