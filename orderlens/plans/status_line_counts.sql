-- Cancelled and returned lines per category over orders of every status.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT p.category,
       CAST(SUM(CASE WHEN o.status = 'Cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled,
       CAST(SUM(CASE WHEN o.status = 'Returned' THEN 1 ELSE 0 END) AS BIGINT) AS returned
FROM i
JOIN o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
GROUP BY p.category
