-- Purchases, value and distinct buyers for every subset of the four attributes.
WITH facts AS (
    SELECT CAST(date_trunc('month', strptime(event_date, '%Y%m%d')) AS DATE) AS report_month,
           coalesce(geo.country, '(not set)') AS country, coalesce(device.category, '(not set)') AS device_category,
           coalesce(traffic_source.medium, '(not set)') AS traffic_source_medium, user_pseudo_id, event_value_in_usd
    FROM ga_events
    WHERE event_name = 'purchase'
      AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))
)
SELECT report_month, country, device_category, traffic_source_medium, CAST(count(*) AS BIGINT) AS purchases,
       CAST(round(sum(CAST(event_value_in_usd AS DECIMAL(38,12))), 2) AS DOUBLE) AS value_usd,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS buyers
FROM facts
GROUP BY CUBE (report_month, country, device_category, traffic_source_medium)
