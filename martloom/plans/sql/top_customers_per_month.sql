WITH {warehouse_first_load}, {monthly_report}
SELECT report_period, customer_name, customer_email, customer_paid_money, spend_rank
FROM (SELECT report_period, customer_name, customer_email, customer_paid_money,
             CAST(rank() OVER (PARTITION BY report_period ORDER BY customer_paid_money DESC) AS INTEGER) AS spend_rank
      FROM customer_report)
WHERE spend_rank <= 10
