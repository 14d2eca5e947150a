-- Purchased item ids absent from the product feed.
WITH lines AS (SELECT event_date, unnest(items) AS it FROM ga_events WHERE event_name = 'purchase')
SELECT it.item_id AS item_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(it.quantity), 0) AS BIGINT) AS quantity,
       min(event_date) AS first_seen, max(event_date) AS last_seen
FROM lines WHERE NOT EXISTS (SELECT 1 FROM item_catalog c WHERE c.item_id = lines.it.item_id)
GROUP BY 1
