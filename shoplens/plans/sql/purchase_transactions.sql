-- One row per transaction id: first-arrived event and number of copies.
WITH kept AS (
    SELECT ecommerce.transaction_id AS transaction_id, event_date, user_pseudo_id, event_value_in_usd,
           ingested_at, event_timestamp
    FROM ga_events
    WHERE event_name = 'purchase'
      AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))
      AND ecommerce.transaction_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, event_timestamp) AS rn,
           count(*) OVER (PARTITION BY transaction_id) AS copies
    FROM kept
)
SELECT transaction_id, CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date, user_pseudo_id,
       event_value_in_usd, ingested_at, CAST(copies AS BIGINT) AS copies
FROM ranked WHERE rn = 1
