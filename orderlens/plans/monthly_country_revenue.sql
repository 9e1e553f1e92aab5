-- Delivered revenue and distinct orders per (order month, customer country).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     c AS (SELECT DISTINCT * FROM customers)
SELECT strftime(o.order_date, '%Y-%m') AS month,
       c.country,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(ROUND(SUM(i.quantity * i.unit_price), 2) AS DECIMAL(38,2)) AS revenue
FROM c
JOIN o ON c.customer_id = o.customer_id
JOIN i ON o.order_id = i.order_id
WHERE o.status = 'Delivered'
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
