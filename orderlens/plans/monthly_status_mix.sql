-- Orders per (order month, status as stored) and their share of the month.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     m AS (SELECT strftime(order_date, '%Y-%m') AS month, status, COUNT(DISTINCT order_id) AS orders FROM o GROUP BY 1, 2),
     t AS (SELECT month, SUM(orders) AS total FROM m GROUP BY 1)
SELECT m.month, m.status,
       CAST(m.orders AS BIGINT) AS orders,
       CAST(CAST((20000 * CAST(m.orders AS HUGEINT) + t.total) // (2 * t.total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS share_pct
FROM m JOIN t ON m.month IS NOT DISTINCT FROM t.month
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
