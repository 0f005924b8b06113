WITH {warehouse_first_load}
SELECT product_type, report_period,
       CAST(sum(product_price) AS BIGINT) AS revenue,
       CAST(CAST(sum(product_price) AS DECIMAL(38, 0)) * 0.10 AS DECIMAL(15, 2)) AS platform_received_money,
       count(*) AS count_order,
       count(DISTINCT customer_id) AS n_customers
FROM order_detail
GROUP BY product_type, report_period
