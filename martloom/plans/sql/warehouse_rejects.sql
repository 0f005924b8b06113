WITH {staged_orders}, {complete_staged},
kept AS (
    SELECT product_name, product_description, product_price, craftsman_name, craftsman_email,
           customer_name, customer_email, order_created_date,
           order_completion_date AS kept_completion, order_status AS kept_status, order_id AS kept_order
    FROM complete
    QUALIFY row_number() OVER (
        PARTITION BY product_name, product_description, product_price, craftsman_name, craftsman_email,
                     customer_name, customer_email, order_created_date
        ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST, order_id DESC NULLS LAST) = 1
)
SELECT * FROM ({natural_key_null_rejects})
UNION ALL
SELECT c.*, 'fact key conflict' AS reject_reason
FROM complete c
JOIN kept k USING (product_name, product_description, product_price, craftsman_name, craftsman_email,
                   customer_name, customer_email, order_created_date)
WHERE c.order_completion_date IS DISTINCT FROM k.kept_completion OR c.order_status IS DISTINCT FROM k.kept_status
   OR c.order_id IS DISTINCT FROM k.kept_order
