-- Chart fetches whose body cannot be used, once per fetch, with the reason (DuckDB).
WITH outcomes AS (
    SELECT fetch_id, entity, page, status, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
           CASE WHEN body IS NULL OR trim(body, E' \t\r\n') = '' THEN 'empty'
                WHEN NOT json_valid(body) THEN 'not_json'
                WHEN json_type(body, '$.tracks.track') = 'ARRAY' THEN NULL
                WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'error') THEN 'error'
                ELSE 'no_tracks' END AS reason
    FROM chart_pages
)
SELECT fetch_id, any_value(entity) AS entity, any_value(page) AS page, any_value(status) AS status,
       any_value(fetched_at) AS fetched_at, any_value(reason) AS reason
FROM outcomes WHERE reason IS NOT NULL GROUP BY fetch_id
