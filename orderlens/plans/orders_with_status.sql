-- Stored order rows whose status is exactly Delivered, repeats included.
SELECT order_id, customer_id, order_date, status
FROM shop_orders
WHERE status = 'Delivered'
