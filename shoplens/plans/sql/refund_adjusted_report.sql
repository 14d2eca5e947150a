-- Gross purchases, refunds and net value per month and medium.
WITH rows AS (
    SELECT CAST(date_trunc('month', strptime(event_date, '%Y%m%d')) AS DATE) AS report_month,
           coalesce(traffic_source.medium, '(not set)') AS traffic_source_medium,
           event_name, CAST(event_value_in_usd AS DECIMAL(38,12)) AS v
    FROM ga_events
    WHERE event_name IN ('purchase', 'refund')
      AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))
)
SELECT report_month, traffic_source_medium,
       CAST(round(sum(v) FILTER (WHERE event_name = 'purchase'), 2) AS DOUBLE) AS gross_usd,
       CAST(round(sum(v) FILTER (WHERE event_name = 'refund'), 2) AS DOUBLE) AS refunds_usd,
       CAST(round(coalesce(sum(v) FILTER (WHERE event_name = 'purchase'), 0)
                  + coalesce(sum(v) FILTER (WHERE event_name = 'refund'), 0), 2) AS DOUBLE) AS net_usd
FROM rows GROUP BY 1, 2
