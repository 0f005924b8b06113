WITH {staged_orders}, {complete_staged}
SELECT 'craftsman' AS entity, craftsman_name AS key_name, craftsman_email AS key_detail,
       CAST(NULL AS BIGINT) AS key_price, count(*) AS n_variants
FROM (SELECT DISTINCT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday FROM complete)
GROUP BY craftsman_name, craftsman_email HAVING count(*) >= 2
UNION ALL
SELECT 'product', product_name, product_description, product_price, count(*)
FROM (SELECT DISTINCT product_name, product_description, product_price, product_type FROM complete)
GROUP BY product_name, product_description, product_price HAVING count(*) >= 2
UNION ALL
SELECT 'customer', customer_name, customer_email, CAST(NULL AS BIGINT), count(*)
FROM (SELECT DISTINCT customer_name, customer_email, customer_address, customer_birthday FROM complete)
GROUP BY customer_name, customer_email HAVING count(*) >= 2
