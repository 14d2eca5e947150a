-- Declared columns of both tables, with their rows and filled values.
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
SELECT 'silver' AS layer, 1 AS position, 'event_date' AS column_name, 'date' AS column_type, true AS required, count(*) AS table_rows, count(event_date) AS filled_values FROM facts
UNION ALL SELECT 'silver' AS layer, 2 AS position, 'traffic_source_medium' AS column_name, 'string' AS column_type, false AS required, count(*) AS table_rows, count(traffic_source_medium) AS filled_values FROM facts
UNION ALL SELECT 'silver' AS layer, 3 AS position, 'user_pseudo_id' AS column_name, 'string' AS column_type, true AS required, count(*) AS table_rows, count(user_pseudo_id) AS filled_values FROM facts
UNION ALL SELECT 'silver' AS layer, 4 AS position, 'ga_session_id' AS column_name, 'bigint' AS column_type, false AS required, count(*) AS table_rows, count(ga_session_id) AS filled_values FROM facts
UNION ALL SELECT 'silver' AS layer, 5 AS position, 'event_value_in_usd' AS column_name, 'double' AS column_type, false AS required, count(*) AS table_rows, count(event_value_in_usd) AS filled_values FROM facts
UNION ALL SELECT 'silver' AS layer, 6 AS position, 'event_timestamp' AS column_name, 'bigint' AS column_type, false AS required, count(*) AS table_rows, count(event_timestamp) AS filled_values FROM facts
UNION ALL SELECT 'silver' AS layer, 7 AS position, 'total_items' AS column_name, 'bigint' AS column_type, false AS required, count(*) AS table_rows, count(total_items) AS filled_values FROM facts
UNION ALL SELECT 'gold' AS layer, 1 AS position, 'report_month' AS column_name, 'date' AS column_type, true AS required, count(*) AS table_rows, count(report_month) AS filled_values FROM report
UNION ALL SELECT 'gold' AS layer, 2 AS position, 'traffic_source_medium' AS column_name, 'string' AS column_type, true AS required, count(*) AS table_rows, count(traffic_source_medium) AS filled_values FROM report
UNION ALL SELECT 'gold' AS layer, 3 AS position, 'purchased_value_usd' AS column_name, 'double' AS column_type, false AS required, count(*) AS table_rows, count(purchased_value_usd) AS filled_values FROM report
UNION ALL SELECT 'gold' AS layer, 4 AS position, 'total_purchased_items' AS column_name, 'bigint' AS column_type, false AS required, count(*) AS table_rows, count(total_purchased_items) AS filled_values FROM report
UNION ALL SELECT 'gold' AS layer, 5 AS position, 'total_purchases' AS column_name, 'bigint' AS column_type, false AS required, count(*) AS table_rows, count(total_purchases) AS filled_values FROM report
UNION ALL SELECT 'gold' AS layer, 6 AS position, 'avg_items_per_purchase' AS column_name, 'double' AS column_type, false AS required, count(*) AS table_rows, count(avg_items_per_purchase) AS filled_values FROM report
