-- Each distinct delivered line with revenue, cost and profit.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT i.order_item_id, i.order_id, i.product_id,
       i.quantity * i.unit_price AS line_revenue,
       i.quantity * p.cost AS line_cost,
       i.quantity * (i.unit_price - p.cost) AS line_profit
FROM i
JOIN o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE o.status = 'Delivered'
