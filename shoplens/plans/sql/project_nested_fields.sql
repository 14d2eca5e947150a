-- Nested fields selected under flat names.
SELECT event_date, traffic_source.medium AS traffic_source_medium, user_pseudo_id,
       device.category AS device_category, geo.country AS country, ecommerce.transaction_id AS transaction_id
FROM ga_events
