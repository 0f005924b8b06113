WITH {staged_orders}, {complete_staged},
ranked AS (
    SELECT *,
           count(*) OVER w AS n_records,
           row_number() OVER (w ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
    FROM complete
    WINDOW w AS (PARTITION BY product_name, product_description, product_price, craftsman_name, craftsman_email,
                              customer_name, customer_email, order_created_date)
)
SELECT product_name, product_description, product_price, craftsman_name, craftsman_email,
       customer_name, customer_email, order_created_date, n_records,
       order_status AS kept_status, order_completion_date AS kept_completion_date
FROM ranked WHERE rn = 1 AND n_records >= 2
