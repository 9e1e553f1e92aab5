-- Rows of each shop table, as written out.
SELECT 'customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM customers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
