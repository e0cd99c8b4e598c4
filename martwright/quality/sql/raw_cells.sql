-- Every value of the nine raw tables, nulls included.
SELECT table_name, column_name, content ->> column_name AS value
FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM raw_rows)
