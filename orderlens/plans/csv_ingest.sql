-- The order lines exactly as stored: a CSV round trip keeps every row and value.
SELECT order_item_id, order_id, product_id, quantity, unit_price
FROM order_items
