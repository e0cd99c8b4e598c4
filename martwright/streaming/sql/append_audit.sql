SELECT if(reason = 'unknown_table', 'unknown', source_table) AS target, count(*) AS received,
       count(reason) AS rejected,
       received - rejected - count(DISTINCT (event_time, payload)) FILTER (reason IS NULL)
           AS redelivered,
       received - rejected - redelivered AS appended
FROM checked_messages
GROUP BY target
