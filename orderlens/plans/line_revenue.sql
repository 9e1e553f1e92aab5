-- Every stored line with quantity times the price paid.
SELECT order_item_id, order_id, quantity * unit_price AS line_revenue
FROM order_items
