-- Facts a strict mark load skipped: arrived from 2024-01-01 UTC for dates up to the first load's mark.
WITH facts AS (
    SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
           traffic_source.medium AS traffic_source_medium,
           user_pseudo_id,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
           event_value_in_usd,
           event_timestamp,
           CAST(CASE WHEN len(list_filter(items, lambda i: i.quantity IS NOT NULL)) > 0
                     THEN list_sum(list_transform(list_filter(items, lambda i: i.quantity IS NOT NULL), lambda i: i.quantity))
                     ELSE coalesce(len(items), 0) END AS BIGINT) AS total_items,
           ingested_at
    FROM ga_events
    WHERE event_name = 'purchase'
      AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))
),
mark AS (SELECT max(event_date) AS m FROM facts WHERE ingested_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
SELECT event_date, traffic_source_medium, user_pseudo_id, ga_session_id, event_value_in_usd, event_timestamp, total_items
FROM facts, mark WHERE ingested_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND event_date <= m
