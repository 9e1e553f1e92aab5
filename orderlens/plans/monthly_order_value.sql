-- Mean delivered order value and lines per order, per order month.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     m AS (
       SELECT strftime(o.order_date, '%Y-%m') AS month,
              COUNT(DISTINCT o.order_id) AS num_orders,
              COUNT(*) AS num_lines,
              SUM(i.quantity * i.unit_price) AS revenue
       FROM o JOIN i ON o.order_id = i.order_id
       WHERE o.status = 'Delivered'
       GROUP BY 1)
SELECT month,
       CAST(num_orders AS BIGINT) AS num_orders,
       CAST(num_lines AS BIGINT) AS num_lines,
       CAST(ROUND(revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + num_orders) // (2 * num_orders)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_order_value,
       CAST(CAST((200 * CAST(num_lines AS HUGEINT) + num_orders) // (2 * num_orders) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS lines_per_order
FROM m
ORDER BY month NULLS FIRST
