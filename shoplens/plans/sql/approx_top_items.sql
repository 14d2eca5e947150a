-- Items holding more than one percent of all purchased quantity (exact quantities).
WITH kept AS (
    SELECT * FROM ga_events
    WHERE event_name = 'purchase'
      AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))
),
lines AS (
    SELECT event_date, unnest(items) AS it FROM kept
),
q AS (SELECT it.item_id AS item_id, coalesce(sum(it.quantity), 0) AS q FROM lines WHERE it.item_id IS NOT NULL GROUP BY 1),
t AS (SELECT coalesce(sum(it.quantity), 0) AS total FROM lines WHERE it.item_id IS NOT NULL)
SELECT item_id, CAST(q AS BIGINT) AS approx_quantity FROM q, t WHERE q > total * 0.01
