-- Delivered orders per order month by number of distinct products on the
-- order, with each size's share of the month's orders (half away from zero).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     b AS (
       SELECT o.order_id, o.order_date, COUNT(DISTINCT i.product_id) AS basket_size
       FROM o JOIN i ON o.order_id = i.order_id
       WHERE o.status = 'Delivered'
       GROUP BY o.order_id, o.customer_id, o.order_date, o.status),
     s AS (
       SELECT strftime(order_date, '%Y-%m') AS month, basket_size, COUNT(*) AS orders
       FROM b WHERE order_date IS NOT NULL
       GROUP BY 1, 2),
     m AS (SELECT month, SUM(orders) AS total FROM s GROUP BY month)
SELECT s.month,
       CAST(s.basket_size AS BIGINT) AS basket_size,
       CAST(s.orders AS BIGINT) AS orders,
       CAST(CAST((20000 * CAST(s.orders AS HUGEINT) + m.total) // (2 * m.total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS share_pct
FROM s JOIN m ON s.month = m.month
ORDER BY 1, 2
