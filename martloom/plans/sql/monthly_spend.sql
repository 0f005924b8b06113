WITH {warehouse_first_load}, {monthly_report}
SELECT customer_name, customer_email, report_period, customer_paid_money, platform_received_money,
       count_order, avg_price_order
FROM customer_report
