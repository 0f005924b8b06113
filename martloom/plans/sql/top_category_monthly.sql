WITH {warehouse_first_load}
SELECT customer_name, customer_email, report_period, product_type AS top_product_category, n AS n_orders
FROM (SELECT customer_id, customer_name, customer_email, report_period, product_type, count(*) AS n
      FROM order_detail GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY customer_id, report_period ORDER BY n DESC, product_type ASC NULLS LAST) = 1
