-- Distinct events delivered more than two hours after they happened.
WITH e AS (SELECT DISTINCT * FROM order_status_events)
SELECT event_id, order_id, status, event_time, received_at,
       CAST((epoch_us(received_at) - epoch_us(event_time)) // 1000000 AS BIGINT) AS delay_seconds
FROM e
WHERE epoch_us(received_at) - epoch_us(event_time) > 7200000000
ORDER BY event_id
