-- Every message of the feed, with the reason if it is unusable.
WITH parsed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at,
                      make_timestamp(epoch_us(event_time)) AS event_time),
           if(starts_with(trim(payload), '{'), TRY_CAST(payload AS JSON), NULL) AS content
    FROM change_feed
), cells AS (
    SELECT *, content ->> column_name AS value
    FROM parsed
    JOIN column_rules ON table_name = source_table
), offences AS (
    SELECT message_id,
           arg_min(column_name, place) FILTER (is_key AND value IS NULL) AS missing_key,
           arg_min(column_name, place) FILTER (value IS NOT NULL AND CASE target_type
               WHEN 'timestamp' THEN TRY_CAST(value AS TIMESTAMP) IS NULL
               WHEN 'decimal' THEN TRY_CAST(value AS DECIMAL(28, 9)) IS NULL
               WHEN 'bigint' THEN TRY_CAST(value AS BIGINT) IS NULL END) AS bad_value
    FROM cells
    GROUP BY ALL
)
SELECT parsed.*,
       CASE WHEN offences.message_id IS NULL THEN 'unknown_table'
            WHEN content IS NULL THEN 'bad_json'
            WHEN missing_key IS NOT NULL THEN 'missing_key'
            WHEN bad_value IS NOT NULL THEN 'bad_value' END AS reason,
       if(content IS NULL, NULL, coalesce(missing_key, bad_value)) AS column_name
FROM parsed
LEFT JOIN offences ON offences.message_id = parsed.message_id
