-- Child rows whose non-null reference matches no parent key.
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name,
       CAST((SELECT COUNT(*) FROM shop_orders o WHERE o.customer_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'order_items', 'order_id',
       CAST((SELECT COUNT(*) FROM order_items i WHERE i.order_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)) AS BIGINT)
UNION ALL
SELECT 'order_items', 'product_id',
       CAST((SELECT COUNT(*) FROM order_items i WHERE i.product_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)) AS BIGINT)
ORDER BY 1, 2
