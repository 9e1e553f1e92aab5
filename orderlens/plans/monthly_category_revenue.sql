-- Delivered revenue, units and distinct orders per (order month, category).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT strftime(o.order_date, '%Y-%m') AS month,
       p.category,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(SUM(i.quantity) AS BIGINT) AS units_sold,
       CAST(ROUND(SUM(i.quantity * i.unit_price), 2) AS DECIMAL(38,2)) AS revenue
FROM i
JOIN o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE o.status = 'Delivered'
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
