WITH placed AS (
    SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders
), happened AS (
    SELECT DISTINCT p.customer_id, e.order_id, e.status, e.event_time, e.event_id
    FROM order_status_events e JOIN placed p USING (order_id)
    WHERE e.status IS NOT NULL
), latest AS (
    SELECT p.order_id, max_by({'order_id': h.order_id, 'status': h.status, 'event_time': h.event_time}, (h.event_time, h.event_id)) AS event
    FROM placed p JOIN happened h ON p.customer_id = h.customer_id AND h.event_time < CAST(p.order_date AS TIMESTAMP)
    GROUP BY p.order_id
)
SELECT p.order_id, p.customer_id, p.order_date,
       l.event.order_id AS last_order_id, l.event.status AS last_status, l.event.event_time AS last_event_time
FROM placed p LEFT JOIN latest l USING (order_id)
