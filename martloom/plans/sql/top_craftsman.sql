WITH {warehouse_first_load}
SELECT customer_name, customer_email, craftsman_id AS top_craftsman_id, craftsman_name, craftsman_email, n AS n_orders
FROM (SELECT customer_id, customer_name, customer_email, craftsman_id, craftsman_name, craftsman_email, count(*) AS n
      FROM order_detail GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, craftsman_id ASC) = 1
