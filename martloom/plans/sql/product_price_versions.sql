WITH {warehouse_first_load},
versions AS (
    SELECT product_name, product_description, count(DISTINCT product_price) AS n_prices,
           min(product_price) AS min_price, max(product_price) AS max_price
    FROM d_product GROUP BY product_name, product_description HAVING count(DISTINCT product_price) >= 2
),
orders AS (
    SELECT p.product_name, p.product_description, count(*) AS n_orders
    FROM f_order f JOIN d_product p ON f.product_id = p.product_id
    GROUP BY p.product_name, p.product_description
)
SELECT v.product_name, v.product_description, v.n_prices, v.min_price, v.max_price,
       CAST(coalesce(o.n_orders, 0) AS BIGINT) AS n_orders
FROM versions v LEFT JOIN orders o USING (product_name, product_description)
