-- The final table of the chart page upsert stream: the latest valid fetch per page key (DuckDB).
WITH parsed AS (
    SELECT fetch_id, lower(regexp_replace(entity, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS entity,
           page, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
           CASE WHEN json_valid(body) AND json_type(body, '$.tracks.track') = 'ARRAY'
                THEN json_array_length(body, '$.tracks.track') END AS tracks
    FROM chart_pages
)
SELECT entity, page, fetch_id, fetched_at, CAST(tracks AS INTEGER) AS tracks
FROM parsed
WHERE tracks IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity, page ORDER BY fetched_at DESC, fetch_id DESC) = 1
