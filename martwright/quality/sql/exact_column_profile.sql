-- The column profile, with the true number of distinct values.
SELECT table_name, column_name, count(cell.table_name) AS row_count,
       row_count - count(value) AS null_count, count(*) FILTER (value = '') AS empty_count,
       min(length(value)) AS min_length, max(length(value)) AS max_length,
       count(DISTINCT value) AS distinct_values
FROM raw_columns
LEFT JOIN raw_cells cell USING (table_name, column_name)
GROUP BY table_name, column_name
