-- Sessions, bounces and purchases per page on which sessions begin.
WITH events AS (
    SELECT *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
           CASE WHEN event_name = 'page_view' THEN regexp_extract(
               list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '^[^?#]*') END AS page
    FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM ga_events)
),
sessions AS (
    SELECT user_pseudo_id, sid,
           coalesce(first(page ORDER BY event_timestamp, page) FILTER (WHERE page IS NOT NULL), '(not set)') AS landing_page,
           count(*) FILTER (WHERE event_name = 'purchase') AS bought,
           count(*) FILTER (WHERE event_name = 'page_view') < 2 AND bought = 0
               AND max(event_timestamp) - min(event_timestamp) <= 10000000 AS bounced,
           sum(CAST(event_value_in_usd AS DECIMAL(38,12))) FILTER (WHERE event_name = 'purchase') AS worth
    FROM events WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY 1, 2
)
SELECT landing_page, CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE bounced) AS BIGINT) AS bounces,
       count(*) FILTER (WHERE bounced) / count(*) AS bounce_rate,
       CAST(count(*) FILTER (WHERE bought > 0) AS BIGINT) AS purchase_sessions,
       CAST(round(sum(worth), 2) AS DOUBLE) AS value_usd
FROM sessions GROUP BY 1
