-- Pass or fail per declared rule of facts (silver) and report (gold).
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
),
rules(layer, rule, violations) AS (
    SELECT 'silver', 'event_date is not null', count(*) FILTER (WHERE event_date IS NULL) FROM facts
    UNION ALL SELECT 'silver', 'user_pseudo_id is not null', count(*) FILTER (WHERE user_pseudo_id IS NULL) FROM facts
    UNION ALL SELECT 'silver', 'event_value_in_usd >= 0 or is null',
                     count(*) FILTER (WHERE event_value_in_usd < 0 OR isnan(event_value_in_usd)) FROM facts
    UNION ALL SELECT 'gold', 'report_month is not null', count(*) FILTER (WHERE report_month IS NULL) FROM report
    UNION ALL SELECT 'gold', 'traffic_source_medium is not null', count(*) FILTER (WHERE traffic_source_medium IS NULL) FROM report
    UNION ALL SELECT 'gold', 'total_purchases > 0', count(*) FILTER (WHERE total_purchases <= 0) FROM report
    UNION ALL SELECT 'gold', 'avg_items_per_purchase >= 0', count(*) FILTER (WHERE avg_items_per_purchase < 0) FROM report
)
SELECT layer, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM rules
