-- Rows of the shards dated 20231201 to 20231207.
SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_value_in_usd,
       traffic_source.medium AS medium
FROM ga_events WHERE event_date BETWEEN '20231201' AND '20231207'
