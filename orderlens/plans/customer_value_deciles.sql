-- Buying customers in ten equal-count bands by delivered lifetime value, with revenue shares.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     s AS (
       SELECT o.customer_id, SUM(i.quantity * i.unit_price) AS total_spent
       FROM o JOIN i ON o.order_id = i.order_id
       WHERE o.status = 'Delivered' AND o.customer_id IN (SELECT customer_id FROM customers)
       GROUP BY o.customer_id),
     r AS (SELECT total_spent, RANK() OVER (ORDER BY total_spent DESC NULLS LAST) AS rk, COUNT(*) OVER () AS n FROM s),
     b AS (SELECT CAST(floor(10 * (rk - 1) / n) + 1 AS INTEGER) AS decile, total_spent FROM r),
     g AS (SELECT decile, COUNT(*) AS customers, SUM(total_spent) AS revenue, MIN(total_spent) AS mn, MAX(total_spent) AS mx
           FROM b GROUP BY decile),
     tot AS (SELECT SUM(revenue) AS total FROM g)
SELECT decile,
       CAST(customers AS BIGINT) AS customers,
       CAST(ROUND(revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN total <> 0 THEN CAST(CAST(sign(revenue) * sign(total) * ((2 * abs(CAST(revenue * 1000000 AS HUGEINT)) + abs(CAST(total * 100 AS HUGEINT))) // (2 * abs(CAST(total * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS revenue_share_pct,
       CAST(mn AS DECIMAL(38,2)) AS min_spent,
       CAST(mx AS DECIMAL(38,2)) AS max_spent
FROM g, tot
ORDER BY decile
