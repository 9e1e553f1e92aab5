-- Five best products by delivered revenue within each category; ties share a rank.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     s AS (
       SELECT p.category, p.product_id, p.product_name,
              SUM(i.quantity) AS units_sold,
              SUM(i.quantity * i.unit_price) AS revenue
       FROM i
       JOIN o ON i.order_id = o.order_id
       JOIN products p ON i.product_id = p.product_id
       WHERE o.status = 'Delivered'
       GROUP BY p.category, p.product_id, p.product_name),
     r AS (SELECT *, RANK() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS rk FROM s)
SELECT category, product_id, product_name,
       CAST(units_sold AS BIGINT) AS units_sold,
       CAST(ROUND(revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(rk AS BIGINT) AS rank_in_category
FROM r
WHERE rk <= 5
ORDER BY category NULLS FIRST, rank_in_category, product_id
