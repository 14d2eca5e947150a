-- Per-shard rows, purchases, devices, arrival window and late rows.
SELECT event_date, CAST(count(*) AS BIGINT) AS event_rows,
       CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchase_rows,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS distinct_users,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - event_timestamp > 24 * 3600000000) AS BIGINT) AS late_rows
FROM ga_events GROUP BY event_date
