-- The columns of the raw tables, also of empty ones.
SELECT DISTINCT table_name, column_name
FROM information_schema.columns
WHERE starts_with(table_name, 'raw_')
