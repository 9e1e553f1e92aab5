-- Every stored customer with its signup date as ISO text and that date plus 800 days.
SELECT customer_id,
       strftime(signup_date, '%Y-%m-%d') AS signup_text,
       strftime(signup_date + INTERVAL 800 DAY, '%Y-%m-%d') AS latest_order_text
FROM customers
