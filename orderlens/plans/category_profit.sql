-- Delivered revenue, cost, profit and margin per category.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     m AS (
       SELECT p.category,
              COUNT(DISTINCT i.order_id) AS orders,
              SUM(i.quantity) AS units_sold,
              SUM(i.quantity * i.unit_price) AS revenue,
              SUM(i.quantity * p.cost) AS cost,
              SUM(i.quantity * (i.unit_price - p.cost)) AS profit
       FROM i
       JOIN products p ON i.product_id = p.product_id
       JOIN o ON i.order_id = o.order_id
       WHERE o.status = 'Delivered'
       GROUP BY p.category)
SELECT category,
       CAST(orders AS BIGINT) AS orders,
       CAST(units_sold AS BIGINT) AS units_sold,
       CAST(ROUND(revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(ROUND(cost, 2) AS DECIMAL(38,2)) AS cost,
       CAST(ROUND(profit, 2) AS DECIMAL(38,2)) AS profit,
       CASE WHEN revenue <> 0 THEN CAST(CAST(sign(profit) * sign(revenue) * ((2 * abs(CAST(profit * 1000000 AS HUGEINT)) + abs(CAST(revenue * 100 AS HUGEINT))) // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS profit_margin_pct
FROM m
ORDER BY profit DESC NULLS LAST, category NULLS FIRST
