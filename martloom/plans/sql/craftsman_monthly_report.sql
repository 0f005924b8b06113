WITH {warehouse_first_load}
SELECT craftsman_name, craftsman_email, report_period,
       CAST(sum(product_price) AS BIGINT) AS sold_money,
       CAST(CAST(sum(product_price) AS DECIMAL(38, 0)) * 0.10 AS DECIMAL(15, 2)) AS platform_received_money,
       count(*) AS count_order,
       CAST(CAST((200 * sum(product_price) + count(product_price)) // (2 * count(product_price)) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(10, 2)) AS avg_price_order,
       CAST(median(diff_order_date) AS DECIMAL(10, 1)) AS median_time_order_completed,
       count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
       count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done,
       count(DISTINCT customer_id) AS n_customers
FROM order_detail
GROUP BY craftsman_id, craftsman_name, craftsman_email, report_period
