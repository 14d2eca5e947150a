-- Distinct devices per audience and month of the snapshot date.
WITH m AS (SELECT user_pseudo_id, occurrence_date, unnest(audiences) AS a FROM ga_users)
SELECT a.id AS audience_id, a.name AS audience_name,
       CAST(date_trunc('month', strptime(occurrence_date, '%Y%m%d')) AS DATE) AS report_month,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS devices
FROM m GROUP BY 1, 2, 3
