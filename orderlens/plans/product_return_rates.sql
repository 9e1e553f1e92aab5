-- Per product over all statuses: distinct orders and the returned and cancelled ones.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     m AS (
       SELECT p.product_id, p.product_name, p.category,
              COUNT(DISTINCT o.order_id) AS total_orders,
              COUNT(DISTINCT CASE WHEN o.status = 'Returned' THEN o.order_id END) AS returned_orders,
              COUNT(DISTINCT CASE WHEN o.status = 'Cancelled' THEN o.order_id END) AS cancelled_orders
       FROM i
       JOIN o ON i.order_id = o.order_id
       JOIN products p ON i.product_id = p.product_id
       GROUP BY p.product_id, p.product_name, p.category)
SELECT product_id, product_name, category,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(returned_orders AS BIGINT) AS returned_orders,
       CAST(cancelled_orders AS BIGINT) AS cancelled_orders,
       CAST(CAST((20000 * CAST(returned_orders AS HUGEINT) + total_orders) // (2 * total_orders) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS return_rate_pct,
       CAST(CAST((20000 * CAST(cancelled_orders AS HUGEINT) + total_orders) // (2 * total_orders) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS cancellation_rate_pct
FROM m
ORDER BY return_rate_pct DESC, product_id
