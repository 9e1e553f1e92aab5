-- Every stored line with half its price paid, rounded half away from zero to cents.
SELECT order_item_id, unit_price, CAST(ROUND(unit_price * 0.5, 2) AS DECIMAL(38,2)) AS half_price
FROM order_items
