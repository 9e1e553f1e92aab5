-- Delivered orders with lines, by date ascending, revenue descending, then ids.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT o.order_id, o.customer_id, o.order_date, SUM(i.quantity * i.unit_price) AS revenue
FROM o JOIN i ON o.order_id = i.order_id
WHERE o.status = 'Delivered'
GROUP BY o.order_id, o.customer_id, o.order_date, o.status
ORDER BY o.order_date NULLS FIRST, revenue DESC NULLS LAST, o.order_id NULLS FIRST, o.customer_id NULLS FIRST
