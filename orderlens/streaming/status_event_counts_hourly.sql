-- Distinct events with a status delivered within two hours, per UTC hour and status.
WITH e AS (SELECT DISTINCT * FROM order_status_events
           WHERE status IS NOT NULL AND epoch_us(received_at) - epoch_us(event_time) <= 7200000000)
SELECT make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS window_start,
       status,
       CAST(COUNT(*) AS BIGINT) AS events
FROM e
GROUP BY 1, 2
ORDER BY 1, 2
