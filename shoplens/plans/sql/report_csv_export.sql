-- The report's CSV text: ISO month, two-decimal money and averages, plain integers, NULL empty.
WITH facts AS (
    SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
           traffic_source.medium AS traffic_source_medium,
           event_value_in_usd,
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
           round(sum(CAST(event_value_in_usd AS DECIMAL(38,12))), 2) AS v,
           sum(total_items) AS i, count(*) AS n
    FROM facts GROUP BY 1, 2
)
SELECT strftime(report_month, '%Y-%m-%d') AS report_month, traffic_source_medium,
       CAST(CAST(v AS DECIMAL(38,2)) AS VARCHAR) AS purchased_value_usd,
       CAST(i AS VARCHAR) AS total_purchased_items, CAST(n AS VARCHAR) AS total_purchases,
       CAST(CAST((200 * i + n) // (2 * n) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))::VARCHAR AS avg_items_per_purchase
FROM report
