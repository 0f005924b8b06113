WITH {warehouse_first_load}
SELECT customer_name, customer_email,
       CAST(sum(product_price) AS BIGINT) AS lifetime_spend,
       count(*) AS lifetime_orders,
       min(report_period) AS first_period,
       max(report_period) AS last_period,
       count(DISTINCT report_period) AS active_months
FROM order_detail
GROUP BY customer_id, customer_name, customer_email
