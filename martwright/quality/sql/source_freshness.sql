WITH timed AS (
    SELECT source_table, epoch_us(arrived_at) AS arrived, epoch_us(event_time) AS happened,
           max(happened) OVER () AS checked
    FROM change_feed
)
SELECT table_name AS source_table, count(arrived) AS messages,
       count(*) FILTER (arrived - happened > 86400000000) AS late_messages,
       make_timestamp(max(arrived)) AS last_arrived_at,
       min(checked - arrived) // 1000000 AS age_seconds,
       if(age_seconds <= 86400, 'fresh', 'stale') AS status
FROM (SELECT DISTINCT table_name FROM column_rules)
LEFT JOIN timed ON timed.source_table = table_name AND arrived <= checked
GROUP BY table_name
