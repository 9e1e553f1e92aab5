-- Each distinct order with the status of its latest feed event, else its snapshot status.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     e AS (SELECT DISTINCT * FROM order_status_events WHERE status IS NOT NULL),
     w AS (SELECT order_id, status, event_time
           FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) AS rn FROM e)
           WHERE rn = 1)
SELECT o.order_id, o.customer_id, o.order_date,
       CASE WHEN w.order_id IS NOT NULL THEN w.status ELSE o.status END AS status,
       w.event_time AS status_time
FROM o LEFT JOIN w ON o.order_id = w.order_id
ORDER BY o.order_id
