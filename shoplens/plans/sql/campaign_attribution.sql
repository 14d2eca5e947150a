-- Purchases and value per month, first-acquisition medium and last campaign followed within 30 days.
WITH pages AS (
    SELECT user_pseudo_id, event_timestamp,
           split_part(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '#', 1) AS page
    FROM ga_events WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
),
links AS (
    SELECT DISTINCT user_pseudo_id, event_timestamp,
           substr(list_filter(string_split(substr(page, strpos(page, '?') + 1), '&'), lambda x: starts_with(x, 'utm_medium='))[1], 12) AS campaign
    FROM pages WHERE strpos(page, '?') > 0
),
facts AS (
    SELECT row_number() OVER () AS id, CAST(date_trunc('month', strptime(event_date, '%Y%m%d')) AS DATE) AS report_month,
           coalesce(traffic_source.medium, '(not set)') AS medium, user_pseudo_id, event_timestamp, event_value_in_usd
    FROM ga_events
    WHERE event_name = 'purchase'
      AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))
),
credited AS (
    SELECT f.id, any_value(report_month) AS report_month, any_value(medium) AS medium, any_value(event_value_in_usd) AS value,
           max({'at': l.event_timestamp, 'campaign': campaign}) FILTER (WHERE campaign IS NOT NULL) AS link
    FROM facts f LEFT JOIN links l ON f.user_pseudo_id = l.user_pseudo_id AND campaign <> ''
         AND l.event_timestamp BETWEEN f.event_timestamp - 30 * 86400000000 AND f.event_timestamp
    GROUP BY f.id
)
SELECT report_month, medium AS traffic_source_medium, coalesce(link.campaign, '(not set)') AS campaign_medium,
       count(*) AS purchases, CAST(round(sum(CAST(value AS DECIMAL(38,12))), 2) AS DOUBLE) AS value_usd
FROM credited GROUP BY 1, 2, 3
