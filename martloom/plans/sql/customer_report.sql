WITH {warehouse_first_load}, {monthly_report}
SELECT * FROM customer_report
