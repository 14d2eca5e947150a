-- Distinct devices of the last 1, 7 and 28 days, for every calendar date.
WITH days AS (SELECT DISTINCT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS day, user_pseudo_id AS device
              FROM ga_events WHERE user_pseudo_id IS NOT NULL),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS event_date FROM days)
SELECT event_date,
       count(DISTINCT device) FILTER (WHERE day = event_date) AS active_1d,
       count(DISTINCT device) FILTER (WHERE day > event_date - 7) AS active_7d,
       count(DISTINCT device) AS active_28d
FROM calendar LEFT JOIN days ON day <= event_date AND day > event_date - 28
GROUP BY event_date
