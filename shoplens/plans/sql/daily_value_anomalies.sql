-- Days whose value per medium departs from the trailing 28-day mean by more than 3 sd.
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
daily AS (
    SELECT event_date, coalesce(traffic_source_medium, '(not set)') AS traffic_source_medium,
           CAST(sum(CAST(event_value_in_usd AS DECIMAL(38,12))) AS DOUBLE) AS v
    FROM facts GROUP BY 1, 2
),
bounds AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM facts),
calendar AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS event_date FROM bounds),
dense AS (
    SELECT c.event_date, m.traffic_source_medium, coalesce(d.v, 0.0) AS v
    FROM (SELECT DISTINCT traffic_source_medium FROM daily) m CROSS JOIN calendar c
    LEFT JOIN daily d ON d.event_date = c.event_date AND d.traffic_source_medium = m.traffic_source_medium
),
stats AS (
    SELECT event_date, traffic_source_medium, v AS value_usd,
           avg(v) OVER w AS trailing_mean, stddev_pop(v) OVER w AS trailing_std,
           event_date - (SELECT lo FROM bounds) AS age
    FROM dense
    WINDOW w AS (PARTITION BY traffic_source_medium ORDER BY event_date
                 RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT event_date, traffic_source_medium, value_usd, trailing_mean, trailing_std,
       CASE WHEN trailing_std = 0 THEN NULL ELSE (value_usd - trailing_mean) / trailing_std END AS z_score,
       coalesce(abs(CASE WHEN trailing_std = 0 THEN NULL ELSE (value_usd - trailing_mean) / trailing_std END) > 3, false) AS is_anomaly
FROM stats WHERE age >= 28
