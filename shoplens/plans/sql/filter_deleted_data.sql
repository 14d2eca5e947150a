-- Raw rows whose medium is NULL or lacks the case-sensitive deleted-data marker.
SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_value_in_usd, traffic_source.medium AS medium
FROM ga_events WHERE traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)')
