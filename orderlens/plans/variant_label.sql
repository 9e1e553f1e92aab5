-- Every stored product split into base name and variant letter, and joined again.
SELECT product_id, product_name,
       CASE WHEN regexp_matches(product_name, '^(.*) ([A-Z])\z') THEN regexp_extract(product_name, '^(.*) ([A-Z])\z', 1) END AS base_name,
       CASE WHEN regexp_matches(product_name, '^(.*) ([A-Z])\z') THEN regexp_extract(product_name, '^(.*) ([A-Z])\z', 2) END AS variant,
       CASE WHEN regexp_matches(product_name, '^(.*) ([A-Z])\z') THEN regexp_extract(product_name, '^(.*) ([A-Z])\z', 1) || ' ' || regexp_extract(product_name, '^(.*) ([A-Z])\z', 2) END AS rebuilt_name
FROM products
