-- Distinct lines of delivered orders with their order's customer, date and line revenue.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT i.order_item_id, i.order_id, o.customer_id, o.order_date, i.product_id, i.quantity, i.unit_price,
       CAST(i.quantity * i.unit_price AS DECIMAL(23,2)) AS line_revenue
FROM i JOIN o ON i.order_id = o.order_id
WHERE o.status = 'Delivered'
