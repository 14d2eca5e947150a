-- Ordered checkout funnel per medium.
WITH sessions AS (
    SELECT *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id
    FROM ga_events
),
r AS (
    SELECT coalesce(traffic_source.medium, '(not set)') AS m, user_pseudo_id AS u, ga_session_id AS s,
           event_name, event_timestamp AS ts
    FROM sessions WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
),
all_s AS (SELECT DISTINCT m, u, s FROM r),
t1 AS (SELECT m, u, s, min(ts) AS t FROM r WHERE event_name = 'view_item' AND ts IS NOT NULL GROUP BY 1, 2, 3),
t2 AS (SELECT r.m, r.u, r.s, min(r.ts) AS t FROM r JOIN t1 USING (m, u, s)
       WHERE r.event_name = 'add_to_cart' AND r.ts >= t1.t GROUP BY 1, 2, 3),
t3 AS (SELECT r.m, r.u, r.s, min(r.ts) AS t FROM r JOIN t2 USING (m, u, s)
       WHERE r.event_name = 'begin_checkout' AND r.ts >= t2.t GROUP BY 1, 2, 3),
t4 AS (SELECT r.m, r.u, r.s, min(r.ts) AS t FROM r JOIN t3 USING (m, u, s)
       WHERE r.event_name = 'purchase' AND r.ts >= t3.t GROUP BY 1, 2, 3)
SELECT a.m AS traffic_source_medium, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(t1.t) AS BIGINT) AS step1_view_item, CAST(count(t2.t) AS BIGINT) AS step2_add_to_cart,
       CAST(count(t3.t) AS BIGINT) AS step3_begin_checkout, CAST(count(t4.t) AS BIGINT) AS step4_purchase
FROM all_s a
LEFT JOIN t1 USING (m, u, s) LEFT JOIN t2 USING (m, u, s) LEFT JOIN t3 USING (m, u, s) LEFT JOIN t4 USING (m, u, s)
GROUP BY 1
