-- Mean delivered revenue per priced line for each customer id, exact to cents
-- (half away from zero); null when no line of the customer has a price.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     s AS (
       SELECT o.customer_id,
              SUM(i.quantity * i.unit_price) AS total,
              COUNT(i.quantity * i.unit_price) AS priced
       FROM i JOIN o ON i.order_id = o.order_id
       WHERE o.status = 'Delivered'
       GROUP BY o.customer_id)
SELECT customer_id,
       CASE WHEN priced > 0 THEN CAST(CAST(sign(total) * ((2 * abs(CAST(total * 100 AS HUGEINT)) + priced) // (2 * priced)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_line_value
FROM s
