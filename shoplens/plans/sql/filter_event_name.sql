-- Raw rows of exact 'purchase' events.
SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_value_in_usd
FROM ga_events WHERE event_name = 'purchase'
