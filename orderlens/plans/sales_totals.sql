-- Delivered units and unrounded revenue per product id.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT i.product_id,
       CAST(SUM(i.quantity) AS BIGINT) AS units_sold,
       SUM(i.quantity * i.unit_price) AS revenue
FROM i JOIN o ON i.order_id = o.order_id
WHERE o.status = 'Delivered'
GROUP BY i.product_id
