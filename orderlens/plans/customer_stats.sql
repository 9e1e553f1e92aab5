-- Per buying customer id present in customers: delivered orders, total spend and band.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     s AS (
       SELECT o.customer_id,
              COUNT(DISTINCT o.order_id) AS order_count,
              SUM(i.quantity * i.unit_price) AS total_spent
       FROM o JOIN i ON o.order_id = i.order_id
       WHERE o.status = 'Delivered' AND o.customer_id IN (SELECT customer_id FROM customers)
       GROUP BY o.customer_id)
SELECT customer_id,
       CAST(order_count AS BIGINT) AS order_count,
       CAST(total_spent AS DECIMAL(38,2)) AS total_spent,
       CASE WHEN order_count = 1 THEN '1. One-time'
            WHEN order_count BETWEEN 2 AND 4 THEN '2. Occasional (2-4)'
            WHEN order_count BETWEEN 5 AND 9 THEN '3. Regular (5-9)'
            ELSE '4. Loyal (10+)' END AS loyalty_band
FROM s
ORDER BY customer_id
