SELECT date_trunc('hour', event_time) AS window_start, order_status,
       count(DISTINCT order_id) AS total_orders, max(event_time) AS last_event_time
FROM order_changes
WHERE arrived_at BETWEEN event_time AND event_time + INTERVAL 48 HOURS
GROUP BY ALL
