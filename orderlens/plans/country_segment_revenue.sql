-- Delivered revenue and distinct orders per (country, segment); each distinct customer row matches.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     c AS (SELECT DISTINCT * FROM customers)
SELECT c.country,
       c.segment,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(ROUND(SUM(i.quantity * i.unit_price), 2) AS DECIMAL(38,2)) AS revenue
FROM c
JOIN o ON c.customer_id = o.customer_id
JOIN i ON o.order_id = i.order_id
WHERE o.status = 'Delivered'
GROUP BY c.country, c.segment
ORDER BY SUM(i.quantity * i.unit_price) DESC NULLS LAST, c.country NULLS FIRST, c.segment NULLS FIRST
