-- Pairs of items in one purchase, copies of an event counted once.
WITH baskets AS (
    SELECT row_number() OVER () AS basket, items FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM ga_events)
    WHERE event_name = 'purchase'
      AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))
),
held AS (SELECT DISTINCT basket, i.item_id AS item FROM (SELECT basket, unnest(items) AS i FROM baskets)
         WHERE i.item_id IS NOT NULL AND i.item_id <> '(not set)'),
single AS (SELECT item, count(*) AS n FROM held GROUP BY item)
SELECT a.item AS item_a, b.item AS item_b, CAST(count(*) AS BIGINT) AS baskets_both,
       CAST(any_value(x.n) AS BIGINT) AS baskets_a, CAST(any_value(y.n) AS BIGINT) AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM held) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.basket = b.basket AND a.item < b.item
JOIN single x ON x.item = a.item JOIN single y ON y.item = b.item
GROUP BY 1, 2
