WITH {order_trace},
counted AS (
    SELECT DISTINCT CASE WHEN feed IN ('wide', 'two_table') THEN 'market' ELSE feed END AS order_system, order_id,
           product_name, product_description, product_price, craftsman_name, craftsman_email,
           customer_name, customer_email, order_created_date
    FROM order_trace WHERE in_report
)
SELECT order_system, order_id, count(*) AS n_fact_rows, CAST(sum(product_price) AS BIGINT) AS counted_money,
       CAST(sum(product_price) - max(product_price) AS BIGINT) AS excess_money
FROM counted GROUP BY order_system, order_id HAVING count(*) > 1
