-- A draw in [0, 1) per stored order id: the first 8 hex digits of
-- md5('42:status:<order_id>') as an integer, over 2^32.
SELECT order_id,
       CAST(('0x' || substr(md5(concat_ws(':', '42', 'status', CAST(order_id AS VARCHAR))), 1, 8)) AS BIGINT) / 4294967296.0 AS u
FROM shop_orders
