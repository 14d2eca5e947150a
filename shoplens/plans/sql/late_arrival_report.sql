-- Rows per shard and arrival-delay band.
WITH d AS (SELECT event_date, epoch_us(ingested_at) - event_timestamp AS delay FROM ga_events)
SELECT event_date,
       CASE WHEN delay IS NULL THEN 'unknown'
            WHEN delay < 3600000000 THEN 'under_1h'
            WHEN delay < 24 * 3600000000 THEN '1h_to_24h'
            WHEN delay < 72 * 3600000000 THEN '1d_to_3d'
            ELSE 'over_3d' END AS delay_band,
       CAST(count(*) AS BIGINT) AS event_rows
FROM d GROUP BY 1, 2
