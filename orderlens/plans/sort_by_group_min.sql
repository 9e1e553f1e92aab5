-- Delivered revenue per category, ordered by the category's first delivered sale date.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT p.category, SUM(i.quantity * i.unit_price) AS revenue
FROM i
JOIN o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE o.status = 'Delivered'
GROUP BY p.category
ORDER BY MIN(o.order_date) NULLS FIRST, p.category NULLS FIRST
