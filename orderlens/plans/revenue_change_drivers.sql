-- Per category and month: what changed delivered revenue since the month before.
WITH s AS (SELECT p.product_id, p.category, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
                  SUM(i.quantity) AS units, SUM(i.quantity * i.unit_price) AS revenue
           FROM (SELECT DISTINCT * FROM order_items) i
           JOIN (SELECT DISTINCT * FROM shop_orders) o ON i.order_id = o.order_id
           JOIN products p ON i.product_id = p.product_id
           WHERE o.status = 'Delivered' AND o.order_date IS NOT NULL AND i.quantity > 0 AND i.unit_price IS NOT NULL
           GROUP BY ALL),
     b AS (SELECT product_id, category, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, units AS pu, revenue AS pr FROM s),
     c AS (SELECT COALESCE(s.month, b.month) AS month,
                  CASE WHEN s.product_id IS NULL THEN b.category ELSE s.category END AS category,
                  s.revenue, b.pr,
                  CAST(sign(s.units - b.pu) * ((2 * CAST(b.pr * 100 AS HUGEINT) * abs(s.units - b.pu) + b.pu) // (2 * b.pu)) AS DECIMAL(36,0)) * 0.01 AS volume
           FROM s FULL JOIN b ON s.product_id = b.product_id AND s.month = b.month)
SELECT strftime(month, '%Y-%m') AS month, category,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(COALESCE(SUM(pr), 0) AS DECIMAL(38,2)) AS previous_revenue,
       CAST(COALESCE(SUM(volume), 0) AS DECIMAL(38,2)) AS volume_effect,
       CAST(COALESCE(SUM(revenue - pr - volume), 0) AS DECIMAL(38,2)) AS price_effect,
       CAST(COALESCE(SUM(CASE WHEN pr IS NULL THEN revenue END), 0) AS DECIMAL(38,2)) AS new_products,
       CAST(COALESCE(SUM(CASE WHEN revenue IS NULL THEN -pr END), 0) AS DECIMAL(38,2)) AS dropped_products
FROM c
WHERE month > (SELECT MIN(month) FROM s) AND month <= (SELECT MAX(month) FROM s)
GROUP BY ALL
