-- Unrounded delivered revenue per customer country; each distinct customer row matches.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     c AS (SELECT DISTINCT * FROM customers)
SELECT c.country,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS revenue
FROM c
JOIN o ON c.customer_id = o.customer_id
JOIN i ON o.order_id = i.order_id
WHERE o.status = 'Delivered'
GROUP BY c.country
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
