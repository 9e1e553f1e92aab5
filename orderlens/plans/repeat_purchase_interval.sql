-- Days between a buyer's consecutive delivered orders (with lines and a date), per band.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE status = 'Delivered' AND order_date IS NOT NULL),
     i AS (SELECT DISTINCT order_id FROM order_items),
     d AS (SELECT o.customer_id, o.order_id, o.order_date FROM o WHERE o.order_id IN (SELECT order_id FROM i)),
     p AS (SELECT order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS days FROM d),
     b AS (SELECT days,
                  CASE WHEN days <= 7 THEN 0 WHEN days <= 30 THEN 1 WHEN days <= 90 THEN 2
                       WHEN days <= 180 THEN 3 WHEN days <= 365 THEN 4 ELSE 5 END AS pos
           FROM p WHERE days IS NOT NULL)
SELECT CASE pos WHEN 0 THEN '0-7 days' WHEN 1 THEN '8-30 days' WHEN 2 THEN '31-90 days'
                WHEN 3 THEN '91-180 days' WHEN 4 THEN '181-365 days' ELSE '366+ days' END AS interval_band,
       CAST(COUNT(*) AS BIGINT) AS repeat_orders,
       CAST(CAST((200 * CAST(SUM(days) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_days
FROM b
GROUP BY pos
ORDER BY pos
