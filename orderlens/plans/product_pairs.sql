-- Pairs of distinct products sharing at least three delivered orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE status = 'Delivered'),
     b AS (SELECT DISTINCT i.order_id, i.product_id FROM order_items i JOIN o ON i.order_id = o.order_id
           WHERE i.product_id IS NOT NULL),
     n AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY product_id),
     pr AS (SELECT a.product_id AS product_a, c.product_id AS product_b, COUNT(*) AS orders_together
            FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
            GROUP BY 1, 2 HAVING COUNT(*) >= 3)
SELECT pr.product_a, pr.product_b,
       CAST(pr.orders_together AS BIGINT) AS orders_together,
       CAST(na.orders AS BIGINT) AS orders_a,
       CAST(nb.orders AS BIGINT) AS orders_b
FROM pr JOIN n na ON pr.product_a = na.product_id JOIN n nb ON pr.product_b = nb.product_id
ORDER BY orders_together DESC, product_a, product_b
