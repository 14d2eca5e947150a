-- Purchases in groups of ten devices and more; smaller groups lose their country, then medium, then device type.
WITH facts AS (
    SELECT CAST(date_trunc('month', strptime(event_date, '%Y%m%d')) AS DATE) AS m,
           coalesce(geo.country, '(not set)') AS c, coalesce(traffic_source.medium, '(not set)') AS t,
           coalesce(device.category, '(not set)') AS d, user_pseudo_id AS u, event_value_in_usd,
           CAST(CASE WHEN len(list_filter(items, lambda i: i.quantity IS NOT NULL)) > 0
                     THEN list_sum(list_transform(list_filter(items, lambda i: i.quantity IS NOT NULL), lambda i: i.quantity))
                     ELSE coalesce(len(items), 0) END AS BIGINT) AS total_items
    FROM ga_events
    WHERE event_name = 'purchase'
      AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))
),
s0 AS (SELECT *, count(DISTINCT u) OVER (PARTITION BY m, c, t, d) AS n FROM facts),
s1 AS (SELECT * REPLACE (count(DISTINCT u) OVER (PARTITION BY m, t, d) AS n, '<Other>' AS c) FROM s0 WHERE n < 10),
s2 AS (SELECT * REPLACE (count(DISTINCT u) OVER (PARTITION BY m, d) AS n, '<Other>' AS t) FROM s1 WHERE n < 10),
s3 AS (SELECT * REPLACE (count(DISTINCT u) OVER (PARTITION BY m) AS n, '<Other>' AS d) FROM s2 WHERE n < 10)
SELECT m AS report_month, c AS country, t AS traffic_source_medium, d AS device_category, event_value_in_usd, total_items
FROM (FROM s0 UNION ALL FROM s1 UNION ALL FROM s2 UNION ALL FROM s3) WHERE n >= 10
