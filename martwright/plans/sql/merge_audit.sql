WITH displaced AS (
    SELECT table_name, count(old.content) AS n
    FROM winning_changes
    LEFT JOIN keyed_raw_rows old USING (table_name, first_key, second_key)
    GROUP BY table_name, first_key, second_key
)
SELECT t.table_name,
       (SELECT count(*) FROM raw_rows r WHERE r.table_name = t.table_name) AS rows_before,
       count(*) FILTER (n = 0) AS keys_inserted, count(*) FILTER (n > 0) AS keys_updated,
       coalesce(sum(n), 0)::BIGINT AS rows_replaced,
       (SELECT count(*) FROM merged_rows m WHERE m.table_name = t.table_name) AS rows_after
FROM (SELECT DISTINCT table_name FROM column_rules) t
LEFT JOIN displaced ON displaced.table_name = t.table_name
GROUP BY t.table_name
