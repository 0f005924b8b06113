WITH {warehouse_first_load}, {monthly_report}
SELECT customer_name, customer_email, report_period, customer_paid_money,
       lag(report_period) OVER w AS prev_period,
       lag(customer_paid_money) OVER w AS prev_spend,
       customer_paid_money - lag(customer_paid_money) OVER w AS spend_change
FROM customer_report
WINDOW w AS (PARTITION BY customer_name, customer_email ORDER BY report_period)
