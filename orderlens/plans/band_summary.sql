-- Per numbered loyalty band: buying customers, mean delivered spend exact to
-- cents (half away from zero) and the smallest order count.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     s AS (
       SELECT o.customer_id,
              COUNT(DISTINCT o.order_id) AS order_count,
              SUM(i.quantity * i.unit_price) AS total_spent
       FROM o JOIN i ON o.order_id = i.order_id
       WHERE o.status = 'Delivered' AND o.customer_id IN (SELECT customer_id FROM customers)
       GROUP BY o.customer_id),
     b AS (
       SELECT CASE WHEN order_count = 1 THEN '1. One-time'
                   WHEN order_count BETWEEN 2 AND 4 THEN '2. Occasional (2-4)'
                   WHEN order_count BETWEEN 5 AND 9 THEN '3. Regular (5-9)'
                   ELSE '4. Loyal (10+)' END AS customer_type,
              COUNT(*) AS num_customers,
              SUM(total_spent) AS spent,
              COUNT(total_spent) AS priced,
              MIN(order_count) AS min_order_count
       FROM s GROUP BY 1)
SELECT customer_type,
       CAST(num_customers AS BIGINT) AS num_customers,
       CASE WHEN priced > 0 THEN CAST(CAST(sign(spent) * ((2 * abs(CAST(spent * 100 AS HUGEINT)) + priced) // (2 * priced)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_value,
       CAST(min_order_count AS BIGINT) AS min_order_count
FROM b
