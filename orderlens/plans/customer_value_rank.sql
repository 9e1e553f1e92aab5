-- Every buying customer ranked by delivered lifetime value over the whole shop.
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
       CAST(ROUND(total_spent, 2) AS DECIMAL(38,2)) AS total_spent,
       CAST(RANK() OVER (ORDER BY total_spent DESC NULLS LAST) AS BIGINT) AS value_rank
FROM s
ORDER BY value_rank, customer_id
