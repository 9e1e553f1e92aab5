-- Distinct delivered lines with their order and product attributes.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT i.product_id, i.order_id, i.order_item_id, i.quantity, i.unit_price,
       o.customer_id, o.order_date, o.status,
       p.product_name, p.category, p.price, p.cost
FROM i
JOIN o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE o.status = 'Delivered'
