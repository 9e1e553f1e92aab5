-- Orders per status text that is null or off the known list, with its near match.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     m AS (
       SELECT status, COUNT(DISTINCT order_id) AS orders
       FROM o
       WHERE status IS NULL OR status NOT IN ('Delivered', 'Shipped', 'Cancelled', 'Returned')
       GROUP BY status)
SELECT status,
       CAST(orders AS BIGINT) AS orders,
       CASE lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))
            WHEN 'delivered' THEN 'Delivered'
            WHEN 'shipped' THEN 'Shipped'
            WHEN 'cancelled' THEN 'Cancelled'
            WHEN 'returned' THEN 'Returned' END AS near_match
FROM m
ORDER BY orders DESC, status NULLS FIRST
