-- Per day of fetch time: fetches, fetches landed over an hour late, largest delay (DuckDB).
WITH fetches AS (
    SELECT fetch_id, min(CAST(landed_at AS TIMESTAMP)) AS landed_at, any_value(CAST(fetched_at AS TIMESTAMP)) AS fetched_at
    FROM chart_pages GROUP BY fetch_id
)
SELECT date_trunc('day', fetched_at) AS window_start, count(*) AS fetches,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS late,
       max((epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6) AS max_delay_s
FROM fetches GROUP BY 1
