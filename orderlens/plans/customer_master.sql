-- One agreed record per customer id; country and segment in their most frequent spelling.
WITH c AS (SELECT DISTINCT * FROM customers),
     t AS (SELECT customer_id, customer_name, signup_date,
                  NULLIF(regexp_replace(country, '^\s+|\s+$', '', 'g'), '') AS country,
                  NULLIF(regexp_replace(segment, '^\s+|\s+$', '', 'g'), '') AS segment
           FROM c),
     co AS (SELECT lower(country) AS k, country AS best FROM t WHERE country IS NOT NULL GROUP BY 1, 2
            QUALIFY ROW_NUMBER() OVER (PARTITION BY lower(country) ORDER BY COUNT(*) DESC, country) = 1),
     se AS (SELECT lower(segment) AS k, segment AS best FROM t WHERE segment IS NOT NULL GROUP BY 1, 2
            QUALIFY ROW_NUMBER() OVER (PARTITION BY lower(segment) ORDER BY COUNT(*) DESC, segment) = 1),
     r AS (SELECT t.customer_id, t.customer_name, co.best AS country, se.best AS segment, t.signup_date
           FROM t LEFT JOIN co ON lower(t.country) = co.k LEFT JOIN se ON lower(t.segment) = se.k),
     n AS (SELECT customer_id, customer_name AS v FROM r WHERE v IS NOT NULL GROUP BY 1, 2
           QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, v) = 1),
     o AS (SELECT customer_id, country AS v FROM r WHERE v IS NOT NULL GROUP BY 1, 2
           QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, v) = 1),
     s AS (SELECT customer_id, segment AS v FROM r WHERE v IS NOT NULL GROUP BY 1, 2
           QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, v) = 1),
     d AS (SELECT customer_id, signup_date AS v FROM r WHERE v IS NOT NULL GROUP BY 1, 2
           QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, v) = 1)
SELECT i.customer_id, n.v AS customer_name, o.v AS country, s.v AS segment, d.v AS signup_date, i.records
FROM (SELECT customer_id, COUNT(*) AS records FROM c GROUP BY 1) i
LEFT JOIN n USING (customer_id) LEFT JOIN o USING (customer_id) LEFT JOIN s USING (customer_id) LEFT JOIN d USING (customer_id)
