WITH started AS (
    SELECT order_id, arg_min(event_time, (received_at, event_id)) AS shipped_at, min(received_at) AS known_at
    FROM order_status_events WHERE status = 'Shipped' GROUP BY order_id
), due AS (
    SELECT order_id, shipped_at, greatest(shipped_at + INTERVAL 7 DAY, known_at) AS alert_at FROM started
)
SELECT order_id, shipped_at, alert_at
FROM due
WHERE alert_at <= (SELECT max(received_at) FROM order_status_events)
  AND NOT EXISTS (
      SELECT 1 FROM order_status_events e
      WHERE e.order_id = due.order_id AND e.status IN ('Delivered', 'Cancelled', 'Returned') AND e.received_at <= due.alert_at
  )
