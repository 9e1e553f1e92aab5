-- Ten products with the largest delivered revenue, grouped by product id.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT p.product_name,
       p.category,
       CAST(SUM(i.quantity) AS BIGINT) AS units_sold,
       CAST(ROUND(SUM(i.quantity * i.unit_price), 2) AS DECIMAL(38,2)) AS revenue
FROM i
JOIN o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE o.status = 'Delivered'
GROUP BY p.product_id, p.product_name, p.category
ORDER BY SUM(i.quantity * i.unit_price) DESC NULLS LAST, p.product_id
LIMIT 10
