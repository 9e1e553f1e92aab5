-- Days from order date (midnight UTC) to the first Delivered event, per order month.
WITH e AS (SELECT DISTINCT * FROM order_status_events WHERE status = 'Delivered'),
     f AS (SELECT order_id, MIN(event_time) AS delivered_at FROM e GROUP BY order_id),
     o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE order_date IS NOT NULL),
     d AS (SELECT strftime(o.order_date, '%Y-%m') AS month,
                  (epoch_us(f.delivered_at) - epoch_us(CAST(o.order_date AS TIMESTAMP))) / 86400000000.0 AS days
           FROM o JOIN f ON o.order_id = f.order_id)
SELECT month, CAST(COUNT(*) AS BIGINT) AS delivered_orders, AVG(days) AS avg_days, MAX(days) AS max_days
FROM d
GROUP BY month
ORDER BY month
