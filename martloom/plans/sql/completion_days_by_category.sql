WITH {warehouse_first_load}
SELECT product_type, report_period, count(diff_order_date) AS n_completed,
       CAST(median(diff_order_date) AS DECIMAL(10, 1)) AS median_days
FROM order_detail GROUP BY product_type, report_period
