-- Per exact medium label: rows, purchase rows, normalised label, deleted-data tests.
WITH g AS (
    SELECT traffic_source.medium AS medium, count(*) AS event_rows,
           count(*) FILTER (WHERE event_name = 'purchase') AS purchase_rows
    FROM ga_events GROUP BY 1
),
n AS (SELECT *, lower(trim(replace(nfc_normalize(medium), chr(160), ' '), ' ')) AS normalized_medium FROM g)
SELECT medium, CAST(event_rows AS BIGINT) AS event_rows, CAST(purchase_rows AS BIGINT) AS purchase_rows,
       normalized_medium,
       coalesce(contains(medium, '(data deleted)'), false) AS dropped_by_rule,
       coalesce(contains(normalized_medium, '(data deleted)'), false) AS deleted_any_case
FROM n
