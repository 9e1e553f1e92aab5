-- Per category: delivered units per order month against the month's discount
-- depth (100 x (list value - paid) / list value, half away from zero to 2
-- places), with the correlation and least-squares slope of units on depth.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     m AS (
       SELECT p.category,
              strftime(o.order_date, '%Y-%m') AS month,
              SUM(i.quantity) AS units,
              SUM(i.quantity * p.price) AS list_value,
              SUM(i.quantity * i.unit_price) AS paid
       FROM i
       JOIN o ON i.order_id = o.order_id
       JOIN products p ON i.product_id = p.product_id
       WHERE o.status = 'Delivered' AND i.quantity IS NOT NULL AND i.unit_price IS NOT NULL AND p.price IS NOT NULL
       GROUP BY 1, 2),
     d AS (
       SELECT category, units,
              CAST(CAST(sign(list_value - paid) * sign(list_value) * ((2 * abs(CAST((list_value - paid) * 1000000 AS HUGEINT)) + abs(CAST(list_value * 100 AS HUGEINT))) // (2 * abs(CAST(list_value * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS discount_pct
       FROM m
       WHERE month IS NOT NULL AND list_value <> 0),
     s AS (
       SELECT category,
              COUNT(*) AS months,
              SUM(units) AS units,
              MIN(discount_pct) AS min_discount_pct,
              MAX(discount_pct) AS max_discount_pct,
              corr(CAST(units AS DOUBLE), CAST(discount_pct AS DOUBLE)) AS c,
              regr_slope(CAST(units AS DOUBLE), CAST(discount_pct AS DOUBLE)) AS b,
              var_pop(CAST(discount_pct AS DOUBLE)) AS vx,
              var_pop(CAST(units AS DOUBLE)) AS vy
       FROM d GROUP BY category)
SELECT category,
       CAST(months AS BIGINT) AS months,
       CAST(units AS BIGINT) AS units,
       min_discount_pct,
       max_discount_pct,
       CASE WHEN months > 1 AND vx > 0 AND vy > 0 THEN c END AS units_discount_corr,
       CASE WHEN months > 1 AND vx > 0 THEN b END AS units_per_discount_point
FROM s
ORDER BY category NULLS FIRST
