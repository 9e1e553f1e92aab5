-- Every stored order with 0/1 flags for the cancelled and returned statuses.
SELECT order_id, status,
       CASE WHEN status = 'Cancelled' THEN 1 ELSE 0 END AS is_cancelled,
       CASE WHEN status = 'Returned' THEN 1 ELSE 0 END AS is_returned
FROM shop_orders
