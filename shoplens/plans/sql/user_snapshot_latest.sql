-- Current state per device from the daily snapshots (newest snapshot wins).
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_pseudo_id
                   ORDER BY occurrence_date DESC, last_updated_date DESC,
                            user_info.last_active_timestamp DESC NULLS LAST,
                            -- ties: the greatest remaining state, NULL lowest
                            user_info.first_purchase_date DESC NULLS LAST, device.category DESC NULLS LAST,
                            geo.country DESC NULLS LAST, user_ltv.purchases DESC NULLS LAST,
                            user_ltv.revenue_in_usd DESC NULLS LAST) AS rn
        FROM ga_users) WHERE rn = 1
)
SELECT user_pseudo_id, occurrence_date, last_updated_date, user_info.last_active_timestamp AS last_active_timestamp,
       user_info.first_purchase_date AS first_purchase_date, device.category AS device_category,
       geo.country AS country, user_ltv.purchases AS ltv_purchases, user_ltv.revenue_in_usd AS ltv_revenue_usd
FROM latest
