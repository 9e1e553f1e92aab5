-- Delivered revenue and active buyers per (signup-month cohort, order month).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     co AS (SELECT DISTINCT customer_id, strftime(signup_date, '%Y-%m') AS cohort FROM customers)
SELECT co.cohort,
       strftime(o.order_date, '%Y-%m') AS month,
       CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS buyers,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(ROUND(SUM(i.quantity * i.unit_price), 2) AS DECIMAL(38,2)) AS revenue
FROM co
JOIN o ON co.customer_id = o.customer_id
JOIN i ON o.order_id = i.order_id
WHERE o.status = 'Delivered'
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
