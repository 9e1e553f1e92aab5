-- Every distinct line of an existing order with order, product and customer attributes.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     c AS (SELECT DISTINCT * FROM customers),
     c1 AS (SELECT customer_id, ANY_VALUE(country) AS country, ANY_VALUE(segment) AS segment
            FROM c GROUP BY customer_id HAVING COUNT(*) = 1)
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price,
       o.customer_id, o.order_date, o.status,
       p.product_name, p.category, p.cost,
       c1.country, c1.segment,
       CAST(i.quantity * i.unit_price AS DECIMAL(23,2)) AS line_revenue,
       CAST(i.quantity * (i.unit_price - p.cost) AS DECIMAL(24,2)) AS line_profit
FROM i
JOIN o ON i.order_id = o.order_id
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN c1 ON o.customer_id = c1.customer_id
