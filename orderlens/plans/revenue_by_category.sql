-- Unrounded delivered revenue per category with a thousands caption (halves to even).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     m AS (
       SELECT p.category, SUM(i.quantity * i.unit_price) AS revenue
       FROM i
       JOIN o ON i.order_id = o.order_id
       JOIN products p ON i.product_id = p.product_id
       WHERE o.status = 'Delivered'
       GROUP BY p.category)
SELECT category,
       CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN revenue IS NOT NULL THEN '$' || CAST(CAST(round_even(revenue / 1000, 0) AS BIGINT) AS VARCHAR) || 'k' END AS revenue_label
FROM m
ORDER BY revenue DESC NULLS LAST, category NULLS FIRST
