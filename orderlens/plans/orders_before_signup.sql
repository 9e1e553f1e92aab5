-- Orders dated before the latest signup date of their customer id.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     s AS (SELECT customer_id, MAX(signup_date) AS signup_date FROM customers WHERE signup_date IS NOT NULL GROUP BY customer_id)
SELECT o.order_id, o.customer_id, o.order_date, o.status, s.signup_date,
       CAST(s.signup_date - o.order_date AS INTEGER) AS days_before
FROM o JOIN s ON o.customer_id = s.customer_id
WHERE o.order_date IS NOT NULL AND s.signup_date > o.order_date
ORDER BY o.order_id
