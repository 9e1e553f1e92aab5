-- Every distinct customer row of a buying customer with its delivered spend and
-- its descending rank within its country (ties share a rank).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     c AS (SELECT DISTINCT * FROM customers),
     s AS (
       SELECT o.customer_id, SUM(i.quantity * i.unit_price) AS total_spent
       FROM o JOIN i ON o.order_id = i.order_id
       WHERE o.status = 'Delivered' AND o.customer_id IN (SELECT customer_id FROM customers)
       GROUP BY o.customer_id)
SELECT c.customer_id, c.country, s.total_spent,
       CAST(RANK() OVER (PARTITION BY c.country ORDER BY s.total_spent DESC NULLS LAST) AS BIGINT) AS rank_in_country
FROM c JOIN s ON c.customer_id = s.customer_id
