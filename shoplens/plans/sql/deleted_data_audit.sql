-- Monthly purchases dropped as deleted data, and kept case variants.
WITH p AS (
    SELECT CAST(date_trunc('month', strptime(event_date, '%Y%m%d')) AS DATE) AS report_month,
           coalesce(contains(traffic_source.medium, '(data deleted)'), false) AS dropped,
           coalesce(contains(lower(traffic_source.medium), '(data deleted)'), false) AS any_case
    FROM ga_events WHERE event_name = 'purchase'
)
SELECT report_month, CAST(count(*) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE dropped) AS BIGINT) AS dropped,
       CAST(count(*) FILTER (WHERE NOT dropped) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE NOT dropped AND any_case) AS BIGINT) AS kept_case_variant
FROM p GROUP BY 1
