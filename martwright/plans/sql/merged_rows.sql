-- Every row of the raw tables after the feed was merged, as JSON.
SELECT * FROM keyed_raw_rows ANTI JOIN winning_changes USING (table_name, first_key, second_key)
UNION ALL BY NAME
SELECT * FROM winning_changes
