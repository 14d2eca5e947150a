-- Value against the same medium's value in the previous calendar month.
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
report AS (
    SELECT CAST(date_trunc('month', event_date) AS DATE) AS report_month,
           coalesce(traffic_source_medium, '(not set)') AS traffic_source_medium,
           CAST(round(sum(CAST(event_value_in_usd AS DECIMAL(38,12))), 2) AS DOUBLE) AS purchased_value_usd,
           CAST(sum(total_items) AS BIGINT) AS total_purchased_items,
           CAST(count(*) AS BIGINT) AS total_purchases,
           CAST((200 * sum(total_items) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_items_per_purchase
    FROM facts
    GROUP BY 1, 2
)
SELECT r.report_month, r.traffic_source_medium, r.purchased_value_usd,
       p.purchased_value_usd AS prev_value_usd,
       CASE WHEN p.purchased_value_usd IS NULL OR r.purchased_value_usd IS NULL OR p.purchased_value_usd = 0
            THEN NULL ELSE (r.purchased_value_usd - p.purchased_value_usd) / p.purchased_value_usd END AS change_ratio
FROM report r
LEFT JOIN report p ON p.traffic_source_medium = r.traffic_source_medium
                  AND p.report_month = CAST(r.report_month - INTERVAL 1 MONTH AS DATE)
