-- Distinct delivered lines with their order and each matching distinct customer row.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     c AS (SELECT DISTINCT customer_id, customer_name, country, segment, signup_date FROM customers)
SELECT o.customer_id, i.order_id, i.order_item_id, i.product_id, i.quantity, i.unit_price,
       o.order_date, o.status,
       c.customer_name, c.country, c.segment, c.signup_date
FROM i
JOIN o ON i.order_id = o.order_id
JOIN c ON o.customer_id = c.customer_id
WHERE o.status = 'Delivered'
