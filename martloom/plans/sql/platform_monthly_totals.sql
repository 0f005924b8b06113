WITH {warehouse_first_load}
SELECT report_period,
       CAST(sum(product_price) AS BIGINT) AS spend,
       CAST(CAST(sum(product_price) AS DECIMAL(38, 0)) * 0.10 AS DECIMAL(15, 2)) AS platform_received_money,
       count(*) AS count_order,
       count(DISTINCT customer_id) AS n_customers,
       count(*) FILTER (WHERE order_status = 'done') AS count_order_done
FROM order_detail
GROUP BY ROLLUP (report_period)
