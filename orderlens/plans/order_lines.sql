-- Distinct lines of distinct delivered orders, with the order's columns.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT i.order_id, i.order_item_id, i.product_id, i.quantity, i.unit_price,
       o.customer_id, o.order_date, o.status
FROM i JOIN o ON i.order_id = o.order_id
WHERE o.status = 'Delivered'
