-- Ten best-selling items by quantity per month.
WITH kept AS (
    SELECT * FROM ga_events
    WHERE event_name = 'purchase'
      AND (traffic_source.medium IS NULL OR NOT contains(traffic_source.medium, '(data deleted)'))
),
lines AS (
    SELECT event_date, unnest(items) AS it FROM kept
),
q AS (
    SELECT CAST(date_trunc('month', strptime(event_date, '%Y%m%d')) AS DATE) AS report_month, it.item_id AS item_id,
           CAST(coalesce(sum(it.quantity), 0) AS BIGINT) AS quantity
    FROM lines WHERE it.item_id IS NOT NULL AND it.item_id <> '(not set)' GROUP BY 1, 2
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY report_month ORDER BY quantity DESC, item_id) AS INTEGER) AS item_rank FROM q)
SELECT report_month, item_rank, item_id, quantity FROM r WHERE item_rank <= 10
