-- Rounded value per purchase per month and medium; NULL on a NULL value.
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
g AS (SELECT CAST(date_trunc('month', event_date) AS DATE) AS report_month,
             coalesce(traffic_source_medium, '(not set)') AS traffic_source_medium,
             CAST(round(sum(CAST(event_value_in_usd AS DECIMAL(38,12))), 2) AS DOUBLE) AS v, count(*) AS n
      FROM facts GROUP BY 1, 2)
SELECT report_month, traffic_source_medium, CASE WHEN n = 0 THEN NULL ELSE v / n END AS value_per_purchase FROM g
