-- Distinct lines joined to an order, per order status, and their share of all such lines.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     s AS (SELECT o.status, COUNT(*) AS lines FROM i JOIN o ON i.order_id = o.order_id GROUP BY o.status),
     a AS (SELECT SUM(lines) AS total FROM s)
SELECT s.status,
       CAST(s.lines AS BIGINT) AS lines,
       CAST(CAST((20000 * CAST(s.lines AS HUGEINT) + a.total) // (2 * a.total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS share_pct
FROM s, a
