SELECT message_id, source_table, reason, column_name
FROM checked_messages
WHERE reason IS NOT NULL
