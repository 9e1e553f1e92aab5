-- Rows with a null in each column of the four shop tables.
SELECT 'customers' AS table_name, c AS column_name, CAST(n AS BIGINT) AS violations FROM (
  SELECT 'customer_id' AS c, COUNT(*) - COUNT(customer_id) AS n FROM customers
  UNION ALL SELECT 'customer_name', COUNT(*) - COUNT(customer_name) FROM customers
  UNION ALL SELECT 'country', COUNT(*) - COUNT(country) FROM customers
  UNION ALL SELECT 'segment', COUNT(*) - COUNT(segment) FROM customers
  UNION ALL SELECT 'signup_date', COUNT(*) - COUNT(signup_date) FROM customers)
UNION ALL
SELECT 'products', c, CAST(n AS BIGINT) FROM (
  SELECT 'product_id' AS c, COUNT(*) - COUNT(product_id) AS n FROM products
  UNION ALL SELECT 'product_name', COUNT(*) - COUNT(product_name) FROM products
  UNION ALL SELECT 'category', COUNT(*) - COUNT(category) FROM products
  UNION ALL SELECT 'price', COUNT(*) - COUNT(price) FROM products
  UNION ALL SELECT 'cost', COUNT(*) - COUNT(cost) FROM products)
UNION ALL
SELECT 'shop_orders', c, CAST(n AS BIGINT) FROM (
  SELECT 'order_id' AS c, COUNT(*) - COUNT(order_id) AS n FROM shop_orders
  UNION ALL SELECT 'customer_id', COUNT(*) - COUNT(customer_id) FROM shop_orders
  UNION ALL SELECT 'order_date', COUNT(*) - COUNT(order_date) FROM shop_orders
  UNION ALL SELECT 'status', COUNT(*) - COUNT(status) FROM shop_orders)
UNION ALL
SELECT 'order_items', c, CAST(n AS BIGINT) FROM (
  SELECT 'order_item_id' AS c, COUNT(*) - COUNT(order_item_id) AS n FROM order_items
  UNION ALL SELECT 'order_id', COUNT(*) - COUNT(order_id) FROM order_items
  UNION ALL SELECT 'product_id', COUNT(*) - COUNT(product_id) FROM order_items
  UNION ALL SELECT 'quantity', COUNT(*) - COUNT(quantity) FROM order_items
  UNION ALL SELECT 'unit_price', COUNT(*) - COUNT(unit_price) FROM order_items)
ORDER BY 1, 2
