-- Vendor lifetime purchases and revenue per device against the purchase facts.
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
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_pseudo_id
                   ORDER BY occurrence_date DESC, last_updated_date DESC,
                            user_info.last_active_timestamp DESC NULLS LAST,
                            user_info.first_purchase_date DESC NULLS LAST, device.category DESC NULLS LAST,
                            geo.country DESC NULLS LAST, user_ltv.purchases DESC NULLS LAST,
                            user_ltv.revenue_in_usd DESC NULLS LAST) AS rn
        FROM ga_users) WHERE rn = 1
),
ev AS (SELECT user_pseudo_id, count(*) AS n,
              CAST(round(sum(CAST(event_value_in_usd AS DECIMAL(38,12))), 2) AS DOUBLE) AS v
       FROM facts WHERE user_pseudo_id IS NOT NULL GROUP BY 1)
SELECT l.user_pseudo_id, l.user_ltv.purchases AS vendor_purchases, CAST(coalesce(ev.n, 0) AS BIGINT) AS event_purchases,
       l.user_ltv.revenue_in_usd AS vendor_revenue_usd, ev.v AS event_revenue_usd,
       l.user_ltv.purchases = coalesce(ev.n, 0) AS purchases_match
FROM latest l LEFT JOIN ev USING (user_pseudo_id)
