-- Periods in which an order kept one status, from the distinct feed events with a status.
WITH e AS (SELECT order_id, event_time, arg_max(status, event_id) AS status
           FROM order_status_events WHERE status IS NOT NULL GROUP BY ALL),
     s AS (SELECT *, LAG(status) OVER (PARTITION BY order_id ORDER BY event_time) AS before FROM e)
SELECT order_id, status, event_time AS valid_from,
       LEAD(event_time) OVER (PARTITION BY order_id ORDER BY event_time) AS valid_to
FROM s WHERE before IS DISTINCT FROM status
