-- Per shard: rows, exact copies, and copies that differ only in arrival time.
WITH n AS (SELECT event_date, count(*) AS event_rows FROM ga_events GROUP BY 1),
exact AS (SELECT event_date, count(*) AS d FROM (SELECT DISTINCT * FROM ga_events) GROUP BY 1),
loose AS (SELECT event_date, count(*) AS d FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM ga_events) GROUP BY 1)
SELECT n.event_date, CAST(n.event_rows AS BIGINT) AS event_rows,
       CAST(n.event_rows - exact.d AS BIGINT) AS exact_copies,
       CAST(n.event_rows - loose.d AS BIGINT) AS copies_ignoring_arrival
FROM n JOIN exact USING (event_date) JOIN loose USING (event_date)
