-- Session id from the key/value parameter list of every row.
SELECT event_date, event_timestamp, user_pseudo_id,
       list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id
FROM ga_events
