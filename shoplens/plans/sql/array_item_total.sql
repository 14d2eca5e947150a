-- Item total of every row: quantities, else the item count, else 0.
SELECT event_date, event_timestamp, user_pseudo_id,
       CAST(CASE WHEN len(list_filter(items, lambda i: i.quantity IS NOT NULL)) > 0
                 THEN list_sum(list_transform(list_filter(items, lambda i: i.quantity IS NOT NULL), lambda i: i.quantity))
                 ELSE coalesce(len(items), 0) END AS BIGINT) AS total_items
FROM ga_events
