WITH {warehouse_first_load},
pairs AS (
    SELECT craftsman_id, craftsman_name, craftsman_email, customer_id, count(DISTINCT report_period) AS months
    FROM order_detail GROUP BY craftsman_id, craftsman_name, craftsman_email, customer_id
)
SELECT craftsman_name, craftsman_email, count(*) AS n_customers,
       count(*) FILTER (WHERE months >= 2) AS n_repeat_customers
FROM pairs GROUP BY craftsman_id, craftsman_name, craftsman_email
