-- Monthly sessions and purchasing sessions per medium.
WITH sessions AS (
    SELECT *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id
    FROM ga_events
),
s AS (
    SELECT CAST(date_trunc('month', strptime(event_date, '%Y%m%d')) AS DATE) AS report_month,
           coalesce(traffic_source.medium, '(not set)') AS traffic_source_medium,
           user_pseudo_id, ga_session_id, max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS bought
    FROM sessions WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT report_month, traffic_source_medium, CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(bought) AS BIGINT) AS purchase_sessions, sum(bought) / count(*) AS conversion_rate
FROM s GROUP BY 1, 2
