-- Distinct tracks carrying each pair of vocabulary genres together (DuckDB).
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
item_genres AS (
    SELECT DISTINCT item_id, artist, title, lower(replace(unnest(tags), '-', ' ')) AS genre
    FROM catalog WHERE lookup_id IS NOT NULL
),
genre_items AS (
    SELECT * FROM item_genres WHERE genre IN (SELECT genre FROM vocab)
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS items
FROM genre_items a
JOIN genre_items b
  ON a.item_id IS NOT DISTINCT FROM b.item_id AND a.artist IS NOT DISTINCT FROM b.artist
 AND a.title IS NOT DISTINCT FROM b.title AND a.genre < b.genre
GROUP BY 1, 2
