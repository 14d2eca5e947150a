-- One row per reported session.
WITH sessions AS (
    SELECT *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id
    FROM ga_events
)
SELECT user_pseudo_id, ga_session_id, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_name = 'page_view') AS BIGINT) AS page_views,
       CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchases,
       CAST(round(sum(CAST(event_value_in_usd AS DECIMAL(38,12))) FILTER (WHERE event_name = 'purchase'), 2) AS DOUBLE) AS purchase_value_usd,
       CAST(count(DISTINCT traffic_source.medium) AS BIGINT) AS mediums
FROM sessions WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
GROUP BY 1, 2
