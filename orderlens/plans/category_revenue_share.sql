-- Each category's share of delivered revenue, as a ratio of sums.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     m AS (
       SELECT p.category, SUM(i.quantity * i.unit_price) AS revenue
       FROM i
       JOIN o ON i.order_id = o.order_id
       JOIN products p ON i.product_id = p.product_id
       WHERE o.status = 'Delivered'
       GROUP BY p.category),
     t AS (SELECT SUM(revenue) AS total FROM m)
SELECT category,
       CAST(ROUND(revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN total <> 0 THEN CAST(CAST(sign(revenue) * sign(total) * ((2 * abs(CAST(revenue * 1000000 AS HUGEINT)) + abs(CAST(total * 100 AS HUGEINT))) // (2 * abs(CAST(total * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS share_pct
FROM m, t
ORDER BY revenue DESC NULLS LAST, category NULLS FIRST
