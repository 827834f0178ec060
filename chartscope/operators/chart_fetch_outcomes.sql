-- Chart fetches and extra copies per HTTP status and outcome (DuckDB).
WITH outcomes AS (
    SELECT fetch_id, status,
           CASE WHEN body IS NULL OR trim(body, E' \t\r\n') = '' THEN 'empty'
                WHEN NOT json_valid(body) THEN 'not_json'
                WHEN json_type(body, '$.tracks.track') = 'ARRAY' THEN 'valid'
                WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'error') THEN 'error'
                ELSE 'no_tracks' END AS outcome
    FROM chart_pages
),
per_fetch AS (
    SELECT fetch_id, any_value(status) AS status, any_value(outcome) AS outcome, count(*) AS copies_and_one
    FROM outcomes GROUP BY fetch_id
)
SELECT status, outcome, count(*) AS fetches, CAST(sum(copies_and_one - 1) AS BIGINT) AS copies
FROM per_fetch GROUP BY status, outcome
