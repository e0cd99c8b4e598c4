WITH versions AS (
    SELECT DISTINCT order_id, order_status, valid_from, valid_to FROM order_version_history
), moves AS (
    SELECT earlier.order_id, earlier.order_status AS from_status, later.order_status AS to_status,
           later.valid_from AS moved_at
    FROM versions earlier
    JOIN versions later ON later.order_id = earlier.order_id AND later.valid_from = earlier.valid_to
    WHERE from_status IS DISTINCT FROM to_status
), timed AS (
    SELECT *, coalesce(
        (SELECT max(moved_at) FROM moves
         WHERE order_id = this.order_id AND moved_at < this.moved_at),
        (SELECT first(valid_from ORDER BY valid_from NULLS FIRST) FROM versions
         WHERE order_id = this.order_id)
    ) AS entered_at
    FROM moves this
)
SELECT from_status, to_status, count(*) AS changes,
       avg((epoch_us(moved_at) - epoch_us(entered_at)) / 3600e6) AS avg_hours
FROM timed
GROUP BY ALL
