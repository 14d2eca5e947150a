-- The monthly report as it stood at the end of each day on which purchases of a group arrived.
WITH facts AS (
    SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
           coalesce(traffic_source.medium, '(not set)') AS traffic_source_medium, event_value_in_usd,
           CAST(to_timestamp(0) AT TIME ZONE 'UTC' + to_microseconds(epoch_us(ingested_at)) - INTERVAL 8 HOUR AS DATE) AS as_of_date,
           CAST(CASE WHEN len(list_filter(items, lambda i: i.quantity IS NOT NULL)) > 0
                     THEN list_sum(list_transform(list_filter(items, lambda i: i.quantity IS NOT NULL), lambda i: i.quantity))
                     ELSE coalesce(len(items), 0) END AS BIGINT) AS total_items
    FROM ga_events
    WHERE event_name = 'purchase'
      AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))
),
days AS (
    SELECT DISTINCT CAST(date_trunc('month', event_date) AS DATE) AS report_month, traffic_source_medium, as_of_date FROM facts
)
SELECT report_month, d.traffic_source_medium, d.as_of_date,
       CAST(round(sum(CAST(event_value_in_usd AS DECIMAL(38,12))), 2) AS DOUBLE) AS purchased_value_usd,
       CAST(sum(total_items) AS BIGINT) AS total_purchased_items, CAST(count(*) AS BIGINT) AS total_purchases,
       CAST((200 * sum(total_items) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_items_per_purchase,
       CAST(count(*) FILTER (WHERE f.as_of_date = d.as_of_date) AS BIGINT) AS added_purchases,
       CAST(count(*) FILTER (WHERE f.as_of_date = d.as_of_date AND event_date < d.as_of_date) AS BIGINT) AS late_purchases,
       d.as_of_date > last_day(report_month) AS month_closed
FROM days d JOIN facts f ON date_trunc('month', f.event_date) = report_month
    AND f.traffic_source_medium = d.traffic_source_medium AND f.as_of_date <= d.as_of_date
GROUP BY 1, 2, 3
