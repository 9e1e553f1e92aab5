-- Distinct customer rows of ids exported with two or more distinct rows.
WITH c AS (SELECT DISTINCT * FROM customers),
     v AS (SELECT customer_id, COUNT(*) AS versions FROM c GROUP BY customer_id HAVING COUNT(*) >= 2)
SELECT c.customer_id, c.customer_name, c.country, c.segment, c.signup_date, CAST(v.versions AS BIGINT) AS versions
FROM c JOIN v ON c.customer_id = v.customer_id
ORDER BY c.customer_id, c.country NULLS FIRST, c.segment NULLS FIRST
