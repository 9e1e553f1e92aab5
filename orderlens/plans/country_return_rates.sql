-- Per customer country: distinct orders of any status and the share returned or cancelled.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     cc AS (SELECT DISTINCT customer_id, country FROM customers),
     m AS (
       SELECT cc.country,
              COUNT(DISTINCT o.order_id) AS total_orders,
              COUNT(DISTINCT CASE WHEN o.status = 'Returned' THEN o.order_id END) AS returned_orders,
              COUNT(DISTINCT CASE WHEN o.status = 'Cancelled' THEN o.order_id END) AS cancelled_orders
       FROM o JOIN cc ON o.customer_id = cc.customer_id
       GROUP BY cc.country)
SELECT country,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(returned_orders AS BIGINT) AS returned_orders,
       CAST(cancelled_orders AS BIGINT) AS cancelled_orders,
       CAST(CAST((20000 * CAST(returned_orders AS HUGEINT) + total_orders) // (2 * total_orders) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS return_rate_pct,
       CAST(CAST((20000 * CAST(cancelled_orders AS HUGEINT) + total_orders) // (2 * total_orders) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS cancellation_rate_pct
FROM m
ORDER BY return_rate_pct DESC, country NULLS FIRST
