WITH {warehouse_first_load}, {customer_months}
SELECT report_period,
       count(*) FILTER (WHERE report_period = first_period) AS n_new,
       count(*) FILTER (WHERE report_period > first_period) AS n_returning
FROM customer_months GROUP BY report_period
