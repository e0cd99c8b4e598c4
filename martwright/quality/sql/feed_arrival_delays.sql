SELECT source_table, count(*) AS messages, avg(hours) AS avg_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.99) AS p99_hours,
       max(hours) AS max_hours
FROM (
    SELECT source_table, (epoch_us(arrived_at) - epoch_us(event_time)) / 3600e6 AS hours
    FROM change_feed
)
WHERE source_table IN (SELECT table_name FROM column_rules)
GROUP BY source_table
