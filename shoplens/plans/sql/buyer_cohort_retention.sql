-- Buyers per first-purchase month and months elapsed, with retention.
WITH facts AS (
    SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
           traffic_source.medium AS traffic_source_medium,
           user_pseudo_id,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
           event_value_in_usd,
           event_timestamp,
           CAST(CASE WHEN len(list_filter(items, lambda i: i.quantity IS NOT NULL)) > 0
                     THEN list_sum(list_transform(list_filter(items, lambda i: i.quantity IS NOT NULL), lambda i: i.quantity))
                     ELSE coalesce(len(items), 0) END AS BIGINT) AS total_items
    FROM ga_events
    WHERE event_name = 'purchase'
      AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))
),
bm AS (
    SELECT DISTINCT user_pseudo_id, CAST(date_trunc('month', event_date) AS DATE) AS month FROM facts
    WHERE user_pseudo_id IS NOT NULL
),
fm AS (SELECT user_pseudo_id, min(month) AS first_month FROM bm GROUP BY 1),
g AS (
    SELECT first_month AS cohort_month, CAST(datediff('month', first_month, month) AS INTEGER) AS months_since,
           count(*) AS buyers
    FROM bm JOIN fm USING (user_pseudo_id) GROUP BY 1, 2
)
SELECT cohort_month, months_since, CAST(buyers AS BIGINT) AS buyers,
       CAST(max(buyers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month) AS BIGINT) AS cohort_size,
       buyers / max(buyers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month) AS retention
FROM g
