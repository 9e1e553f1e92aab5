-- Monthly buyer retention by the month of each buyer's first delivered order.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE status = 'Delivered' AND order_date IS NOT NULL),
     bm AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM o),
     f AS (SELECT customer_id, MIN(m) AS cm FROM bm GROUP BY customer_id),
     sz AS (SELECT cm, COUNT(*) AS cohort_size FROM f GROUP BY cm),
     cell AS (
       SELECT f.cm, CAST(date_diff('month', f.cm, bm.m) AS INTEGER) AS months_since, COUNT(*) AS buyers
       FROM bm JOIN f ON bm.customer_id = f.customer_id
       GROUP BY 1, 2)
SELECT strftime(cell.cm, '%Y-%m') AS cohort,
       cell.months_since,
       CAST(cell.buyers AS BIGINT) AS buyers,
       CAST(sz.cohort_size AS BIGINT) AS cohort_size,
       CAST(CAST((20000 * CAST(cell.buyers AS HUGEINT) + sz.cohort_size) // (2 * sz.cohort_size) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS retention_pct
FROM cell JOIN sz ON cell.cm = sz.cm
ORDER BY cohort, months_since
