-- Per UTC day: orders whose latest event by the end of the day says Shipped, found
-- by looking every order up on every day.
WITH e AS (SELECT DISTINCT * FROM order_status_events
           WHERE status IS NOT NULL AND order_id IN (SELECT order_id FROM shop_orders)),
     v AS (SELECT order_id, SUM(quantity * unit_price) AS value FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
     p AS (SELECT order_id, status, CAST(event_time AS DATE) AS since,
                  LEAD(CAST(event_time AS DATE)) OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS until
           FROM e),
     d AS (SELECT CAST(UNNEST(generate_series(MIN(CAST(event_time AS DATE)), MAX(CAST(event_time AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM e),
     u AS (SELECT d.day, p.order_id FROM d JOIN p ON p.since <= d.day AND (p.until IS NULL OR d.day < p.until)
           WHERE p.status = 'Shipped')
SELECT d.day,
       (SELECT COUNT(*) FROM u WHERE u.day = d.day) AS orders_under_way,
       CAST(COALESCE((SELECT SUM(v.value) FROM u JOIN v USING (order_id) WHERE u.day = d.day), 0) AS DECIMAL(38,2)) AS value_under_way,
       (SELECT COUNT(*) FROM u WHERE u.day = d.day
          AND NOT EXISTS (SELECT 1 FROM u b WHERE b.order_id = u.order_id AND b.day = d.day - 1)) AS entered,
       (SELECT COUNT(*) FROM u WHERE u.day = d.day - 1
          AND NOT EXISTS (SELECT 1 FROM u b WHERE b.order_id = u.order_id AND b.day = d.day)) AS cleared
FROM d
