-- Monthly lines, quantity and item revenue per catalog category.
WITH kept AS (
    SELECT * FROM ga_events
    WHERE event_name = 'purchase'
      AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))
),
lines AS (
    SELECT event_date, unnest(items) AS it FROM kept
)
SELECT CAST(date_trunc('month', strptime(l.event_date, '%Y%m%d')) AS DATE) AS report_month,
       CASE WHEN c.item_id IS NULL THEN '(unknown item)' WHEN c.item_category IS NULL THEN '(not set)'
            ELSE c.item_category END AS item_category,
       CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(l.it.quantity), 0) AS BIGINT) AS quantity,
       CAST(round(sum(CAST(l.it.item_revenue_in_usd AS DECIMAL(38,12))), 2) AS DOUBLE) AS revenue_usd
FROM lines l LEFT JOIN item_catalog c ON c.item_id = l.it.item_id
GROUP BY 1, 2
