-- Loyalty bands with plain labels and the unrounded mean value, in band order.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     s AS (
       SELECT o.customer_id,
              COUNT(DISTINCT o.order_id) AS order_count,
              SUM(i.quantity * i.unit_price) AS total_spent
       FROM o JOIN i ON o.order_id = i.order_id
       WHERE o.status = 'Delivered' AND o.customer_id IN (SELECT customer_id FROM customers)
       GROUP BY o.customer_id)
SELECT CASE WHEN order_count = 1 THEN 'One-time (1 order)'
            WHEN order_count BETWEEN 2 AND 4 THEN 'Occasional (2-4)'
            WHEN order_count BETWEEN 5 AND 9 THEN 'Regular (5-9)'
            ELSE 'Loyal (10+)' END AS customer_type,
       CAST(COUNT(*) AS BIGINT) AS num_customers,
       CAST(SUM(total_spent) AS DOUBLE) / COUNT(total_spent) AS avg_value
FROM s
GROUP BY 1
ORDER BY MIN(order_count)
