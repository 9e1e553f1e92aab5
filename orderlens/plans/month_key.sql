-- Every stored order with its yyyy-MM month.
SELECT order_id, order_date, strftime(order_date, '%Y-%m') AS month
FROM shop_orders
