-- A status per stored order id from the shop's status mix: Delivered 78%,
-- Shipped 9%, Cancelled 7%, Returned 6%, picked by the seeded draw.
WITH d AS (
  SELECT order_id,
         CAST(('0x' || substr(md5(concat_ws(':', '42', 'status', CAST(order_id AS VARCHAR))), 1, 8)) AS BIGINT) / 4294967296.0 AS u
  FROM shop_orders)
SELECT order_id,
       CASE WHEN u < 0.78 THEN 'Delivered'
            WHEN u < 0.87 THEN 'Shipped'
            WHEN u < 0.94 THEN 'Cancelled'
            ELSE 'Returned' END AS drawn_status
FROM d
