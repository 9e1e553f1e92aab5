-- Distinct order lines with suspect values per kind, with the revenue they carry.
WITH i AS (SELECT DISTINCT * FROM order_items),
     ok AS (SELECT DISTINCT order_id FROM shop_orders),
     x AS (
       SELECT i.*, p.price, p.cost, p.product_id IS NOT NULL AS has_product, ok.order_id IS NOT NULL AS has_order
       FROM i
       LEFT JOIN products p ON i.product_id = p.product_id
       LEFT JOIN ok ON i.order_id = ok.order_id),
     k AS (
       SELECT 1 AS pos, 'null_quantity' AS kind, * FROM x WHERE quantity IS NULL
       UNION ALL SELECT 2, 'zero_quantity', * FROM x WHERE quantity = 0
       UNION ALL SELECT 3, 'null_price', * FROM x WHERE unit_price IS NULL
       UNION ALL SELECT 4, 'zero_price', * FROM x WHERE unit_price = 0
       UNION ALL SELECT 5, 'above_list', * FROM x WHERE has_product AND unit_price > price
       UNION ALL SELECT 6, 'below_cost', * FROM x WHERE has_product AND unit_price < cost
       UNION ALL SELECT 7, 'unknown_order', * FROM x WHERE NOT has_order
       UNION ALL SELECT 8, 'unknown_product', * FROM x WHERE NOT has_product),
     kinds AS (
       SELECT * FROM (VALUES (1, 'null_quantity'), (2, 'zero_quantity'), (3, 'null_price'), (4, 'zero_price'),
                             (5, 'above_list'), (6, 'below_cost'), (7, 'unknown_order'), (8, 'unknown_product')) t(pos, kind))
SELECT kinds.kind,
       CAST(COUNT(k.kind) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(k.quantity * k.unit_price), 0) AS DECIMAL(38,2)) AS revenue_at_risk
FROM kinds LEFT JOIN k ON kinds.kind = k.kind
GROUP BY kinds.pos, kinds.kind
ORDER BY kinds.pos
