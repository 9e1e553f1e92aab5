-- List value against price paid on delivered lines per category.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     m AS (
       SELECT p.category,
              COUNT(*) AS lines,
              SUM(CASE WHEN i.unit_price < p.price THEN 1 ELSE 0 END) AS discounted_lines,
              SUM(i.quantity * p.price) AS list_value,
              SUM(i.quantity * i.unit_price) AS paid
       FROM i
       JOIN o ON i.order_id = o.order_id
       JOIN products p ON i.product_id = p.product_id
       WHERE o.status = 'Delivered' AND i.quantity IS NOT NULL AND i.unit_price IS NOT NULL AND p.price IS NOT NULL
       GROUP BY p.category)
SELECT category,
       CAST(lines AS BIGINT) AS lines,
       CAST(discounted_lines AS BIGINT) AS discounted_lines,
       CAST(ROUND(list_value, 2) AS DECIMAL(38,2)) AS list_value,
       CAST(ROUND(paid, 2) AS DECIMAL(38,2)) AS paid,
       CASE WHEN list_value <> 0 THEN CAST(CAST(sign(list_value - paid) * sign(list_value) * ((2 * abs(CAST((list_value - paid) * 1000000 AS HUGEINT)) + abs(CAST(list_value * 100 AS HUGEINT))) // (2 * abs(CAST(list_value * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS discount_pct
FROM m
ORDER BY category NULLS FIRST
