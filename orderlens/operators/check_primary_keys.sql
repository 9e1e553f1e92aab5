-- Distinct non-null key values held by two or more rows, per shop table.
SELECT 'customers' AS table_name, 'customer_id' AS column_name,
       CAST((SELECT COUNT(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'products', 'product_id',
       CAST((SELECT COUNT(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT)
UNION ALL
SELECT 'shop_orders', 'order_id',
       CAST((SELECT COUNT(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT)
UNION ALL
SELECT 'order_items', 'order_item_id',
       CAST((SELECT COUNT(*) FROM (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT)
ORDER BY 1, 2
