-- One row per event: redelivered copies are identical.
SELECT DISTINCT event_id, order_id, status, event_time, received_at FROM order_status_events
