-- Raw purchases: count, distinct devices, first and last shard date text.
SELECT CAST(count(*) AS BIGINT) AS total_purchase_events,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS distinct_users,
       min(event_date) AS earliest_date, max(event_date) AS latest_date
FROM ga_events WHERE event_name = 'purchase'
