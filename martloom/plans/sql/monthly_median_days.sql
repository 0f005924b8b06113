WITH {warehouse_first_load}, {monthly_report}
SELECT customer_name, customer_email, report_period, median_time_order_completed
FROM customer_report
