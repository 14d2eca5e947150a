-- Kept raw purchases against the facts: count and date range.
WITH facts AS (
    SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
           traffic_source.medium AS traffic_source_medium,
           user_pseudo_id,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
           event_value_in_usd,
           event_timestamp,
           CAST(CASE WHEN len(list_filter(items, lambda i: i.quantity IS NOT NULL)) > 0
                     THEN list_sum(list_transform(list_filter(items, lambda i: i.quantity IS NOT NULL), lambda i: i.quantity))
                     ELSE coalesce(len(items), 0) END AS BIGINT) AS total_items
    FROM ga_events
    WHERE event_name = 'purchase'
      AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))
),
src AS (SELECT CAST(count(*) AS BIGINT) AS source_kept,
               min(CAST(strptime(event_date, '%Y%m%d') AS DATE)) AS source_earliest,
               max(CAST(strptime(event_date, '%Y%m%d') AS DATE)) AS source_latest
        FROM ga_events WHERE event_name = 'purchase'
          AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))),
f AS (SELECT CAST(count(*) AS BIGINT) AS fact_rows, min(event_date) AS fact_earliest, max(event_date) AS fact_latest FROM facts)
SELECT source_kept, source_earliest, source_latest, fact_rows, fact_earliest, fact_latest,
       source_kept = fact_rows AS counts_match,
       CASE WHEN source_earliest IS NULL OR fact_earliest IS NULL THEN NULL
            ELSE source_earliest = fact_earliest AND source_latest = fact_latest END AS dates_match
FROM src, f
