-- Delivered revenue and orders with lines per order month.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT strftime(o.order_date, '%Y-%m') AS month,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS num_orders,
       CAST(ROUND(SUM(i.quantity * i.unit_price), 2) AS DECIMAL(38,2)) AS revenue
FROM o
JOIN i ON o.order_id = i.order_id
WHERE o.status = 'Delivered'
GROUP BY 1
ORDER BY 1 NULLS FIRST
