-- Every combination of dimensions in one GROUP BY CUBE; country and segment in their most frequent spelling.
WITH c AS (
    SELECT DISTINCT * FROM customers
), named AS (
    SELECT customer_id, 'country' AS field, nullif(regexp_replace(country, '^\s+|\s+$', '', 'g'), '') AS value FROM c
    UNION ALL
    SELECT customer_id, 'segment', nullif(regexp_replace(segment, '^\s+|\s+$', '', 'g'), '') FROM c
), spelled AS (
    SELECT field, lower(value) AS key, value FROM named WHERE value IS NOT NULL GROUP BY field, value
    QUALIFY row_number() OVER (PARTITION BY field, lower(value) ORDER BY count(*) DESC, value) = 1
), agreed AS (
    SELECT n.customer_id, n.field, s.value FROM named n JOIN spelled s ON n.field = s.field AND lower(n.value) = s.key GROUP BY n.customer_id, n.field, s.value
    QUALIFY row_number() OVER (PARTITION BY n.customer_id, n.field ORDER BY count(*) DESC, s.value) = 1
), buyers AS (
    SELECT customer_id, max(value) FILTER (WHERE field = 'country') AS country, max(value) FILTER (WHERE field = 'segment') AS segment
    FROM (SELECT DISTINCT customer_id FROM c) LEFT JOIN agreed USING (customer_id) GROUP BY customer_id
), lines AS (
    SELECT o.order_id, o.customer_id, strftime(o.order_date, '%Y-%m') AS month, p.category, b.country, b.segment, l.quantity, l.unit_price
    FROM (SELECT DISTINCT * FROM order_items) l
    JOIN (SELECT DISTINCT * FROM shop_orders WHERE status = 'Delivered') o USING (order_id)
    JOIN products p USING (product_id)
    JOIN buyers b ON b.customer_id = o.customer_id
)
SELECT
    concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
              CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(segment) = 0 THEN 'segment' END) AS grouped_by,
    month, category, country, segment,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS buyers,
    coalesce(sum(quantity), 0) AS units,
    coalesce(sum(quantity * unit_price), 0) AS revenue
FROM lines
GROUP BY CUBE (month, category, country, segment)
