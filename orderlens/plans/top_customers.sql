-- Twenty customer ids with the largest delivered lifetime value, one row per distinct customer row.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     c AS (SELECT DISTINCT * FROM customers),
     s AS (
       SELECT o.customer_id,
              COUNT(DISTINCT o.order_id) AS total_orders,
              SUM(i.quantity * i.unit_price) AS ltv,
              COUNT(i.quantity * i.unit_price) AS priced
       FROM o JOIN i ON o.order_id = i.order_id
       WHERE o.status = 'Delivered' AND o.customer_id IN (SELECT customer_id FROM customers)
       GROUP BY o.customer_id),
     top AS (SELECT * FROM s ORDER BY ltv DESC NULLS LAST, customer_id LIMIT 20)
SELECT c.customer_id, c.customer_name, c.country, c.segment,
       CAST(top.total_orders AS BIGINT) AS total_orders,
       CAST(ROUND(top.ltv, 2) AS DECIMAL(38,2)) AS lifetime_value,
       CASE WHEN top.priced > 0 THEN CAST(CAST(sign(top.ltv) * ((2 * abs(CAST(top.ltv * 100 AS HUGEINT)) + top.priced) // (2 * top.priced)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_line_value
FROM top JOIN c ON c.customer_id = top.customer_id
ORDER BY top.ltv DESC NULLS LAST, c.customer_id, c.customer_name NULLS FIRST, c.country NULLS FIRST, c.segment NULLS FIRST
