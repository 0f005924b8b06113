WITH {warehouse_first_load}, {monthly_report}
SELECT customer_name, customer_email, report_period, count_order_created, count_order_in_progress,
       count_order_delivery, count_order_done, count_order_not_done
FROM customer_report
