-- Every stored customer id with its Customer_0001-style label.
SELECT customer_id, format('Customer_{:04d}', customer_id) AS customer_label
FROM customers
