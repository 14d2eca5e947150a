-- How purchase item totals arise.
WITH kept AS (
    SELECT * FROM ga_events
    WHERE event_name = 'purchase'
      AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))
),
c AS (
    SELECT CASE WHEN items IS NULL THEN 'null_items'
                WHEN len(items) = 0 THEN 'empty_items'
                WHEN len(list_filter(items, lambda i: i.quantity IS NOT NULL)) = 0 THEN 'all_quantities_null'
                WHEN len(list_filter(items, lambda i: i.quantity IS NOT NULL)) < len(items) THEN 'some_quantities_null'
                ELSE 'all_quantities_set' END AS case_name,
           CASE WHEN len(list_filter(items, lambda i: i.quantity IS NOT NULL)) > 0
                THEN list_sum(list_transform(list_filter(items, lambda i: i.quantity IS NOT NULL), lambda i: i.quantity))
                ELSE coalesce(len(items), 0) END AS total_items,
           coalesce(len(items), 0) AS n
    FROM kept
)
SELECT case_name, CAST(count(*) AS BIGINT) AS purchases, CAST(sum(total_items) AS BIGINT) AS total_items,
       CAST(sum(n) AS BIGINT) AS items
FROM c GROUP BY 1
