-- Raw rows breaking a structural rule, one row per rule broken.
WITH r AS (
    SELECT *,
           coalesce(regexp_full_match(event_date, '[0-9]{8}') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL, false) AS good_date,
           len(list_filter(event_params, lambda p: p.key = 'ga_session_id')) AS session_keys
    FROM ga_events
)
SELECT 'bad_event_date' AS rule, event_date, event_timestamp, event_name, user_pseudo_id FROM r WHERE NOT good_date
UNION ALL
SELECT 'no_timestamp', event_date, event_timestamp, event_name, user_pseudo_id FROM r WHERE event_timestamp IS NULL
UNION ALL
SELECT 'date_mismatch', event_date, event_timestamp, event_name, user_pseudo_id FROM r
WHERE good_date AND event_timestamp IS NOT NULL
  AND strftime(make_timestamp(event_timestamp - 8 * 3600000000), '%Y%m%d') <> event_date
UNION ALL
SELECT 'repeated_session_key', event_date, event_timestamp, event_name, user_pseudo_id FROM r WHERE session_keys > 1
UNION ALL
SELECT 'purchase_without_user', event_date, event_timestamp, event_name, user_pseudo_id FROM r
WHERE event_name = 'purchase' AND user_pseudo_id IS NULL
