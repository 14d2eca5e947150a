-- Purchases and value per month, country and consent to ad personalisation at the time.
WITH facts AS (
    SELECT row_number() OVER () AS id, event_date, coalesce(geo.country, '(not set)') AS country, user_pseudo_id, event_value_in_usd
    FROM ga_events
    WHERE event_name = 'purchase'
      AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))
),
answers AS (
    SELECT user_pseudo_id, occurrence_date, bool_or(privacy_info.is_ads_personalization_allowed = 'No') AS denied,
           bool_or(privacy_info.is_ads_personalization_allowed = 'Yes') AS allowed
    FROM ga_users GROUP BY 1, 2
),
latest AS (
    SELECT f.*, denied, allowed
    FROM facts f LEFT JOIN answers a ON f.user_pseudo_id = a.user_pseudo_id AND a.occurrence_date <= f.event_date
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY a.occurrence_date DESC NULLS LAST) = 1
)
SELECT CAST(date_trunc('month', strptime(event_date, '%Y%m%d')) AS DATE) AS report_month, country,
       CASE WHEN denied THEN 'denied' WHEN allowed THEN 'allowed' ELSE 'unknown' END AS consent,
       count(*) AS purchases, CAST(round(sum(CAST(event_value_in_usd AS DECIMAL(38,12))), 2) AS DOUBLE) AS value_usd
FROM latest GROUP BY 1, 2, 3
