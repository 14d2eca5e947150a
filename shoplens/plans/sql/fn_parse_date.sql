-- Shard date text parsed as a date.
SELECT event_date AS shard, CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date FROM ga_events
