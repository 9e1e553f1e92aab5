-- Distinct delivered orders per product category.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT p.category, CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders
FROM i
JOIN o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE o.status = 'Delivered'
GROUP BY p.category
