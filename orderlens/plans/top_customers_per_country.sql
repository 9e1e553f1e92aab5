-- Top three candidates (distinct customer rows) by delivered spend within each country.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     c AS (SELECT DISTINCT * FROM customers),
     s AS (
       SELECT o.customer_id, SUM(i.quantity * i.unit_price) AS total_spent
       FROM o JOIN i ON o.order_id = i.order_id
       WHERE o.status = 'Delivered'
       GROUP BY o.customer_id),
     r AS (
       SELECT c.country, c.customer_name, c.customer_id, s.total_spent,
              RANK() OVER (PARTITION BY c.country ORDER BY s.total_spent DESC NULLS LAST) AS rk
       FROM c JOIN s ON c.customer_id = s.customer_id)
SELECT country, customer_name,
       CAST(ROUND(total_spent, 2) AS DECIMAL(38,2)) AS total_spent,
       CAST(rk AS BIGINT) AS rank_in_country
FROM r
WHERE rk <= 3
ORDER BY country NULLS FIRST, rank_in_country, customer_id
