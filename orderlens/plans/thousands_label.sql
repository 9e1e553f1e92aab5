-- Unrounded delivered revenue per customer country with a thousands caption (halves to even).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     c AS (SELECT DISTINCT * FROM customers),
     m AS (
       SELECT c.country, SUM(i.quantity * i.unit_price) AS revenue
       FROM c
       JOIN o ON c.customer_id = o.customer_id
       JOIN i ON o.order_id = i.order_id
       WHERE o.status = 'Delivered'
       GROUP BY c.country)
SELECT country,
       CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN revenue IS NOT NULL THEN '$' || CAST(CAST(round_even(revenue / 1000, 0) AS BIGINT) AS VARCHAR) || 'k' END AS revenue_label
FROM m
ORDER BY revenue DESC NULLS LAST, country NULLS FIRST
