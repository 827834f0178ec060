-- Fetches, valid fetches, failures and throttled fetches per hour of fetch time (DuckDB).
WITH fetches AS (
    SELECT fetch_id, any_value(CAST(fetched_at AS TIMESTAMP)) AS fetched_at, any_value(status) AS status,
           bool_or(json_valid(body) AND coalesce(json_type(body, '$.tracks.track') = 'ARRAY', false)) AS valid
    FROM (SELECT fetch_id, fetched_at, status,
                 CASE WHEN json_valid(body) THEN body END AS body
          FROM chart_pages)
    GROUP BY fetch_id
)
SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS fetches,
       count(*) FILTER (WHERE valid) AS valid, count(*) FILTER (WHERE NOT valid) AS failed,
       count(*) FILTER (WHERE status = 429) AS throttled
FROM fetches GROUP BY 1
