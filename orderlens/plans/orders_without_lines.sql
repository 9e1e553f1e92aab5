-- Distinct orders whose order_id appears on no order line.
SELECT DISTINCT order_id, customer_id, order_date, status
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
ORDER BY order_id
