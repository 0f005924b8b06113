WITH {warehouse_first_load},
totals AS (
    SELECT c.customer_id, count(f.customer_id) AS count_order, CAST(coalesce(sum(p.product_price), 0) AS BIGINT) AS customer_paid_money,
           coalesce(max(f.order_created_date) < DATE '2024-01-01', true) AS is_erased
    FROM d_customer c
    LEFT JOIN f_order f ON f.customer_id = c.customer_id
    LEFT JOIN d_product p ON p.product_id = f.product_id
    GROUP BY c.customer_id
)
SELECT customer_id,
       CASE WHEN is_erased THEN 'erased' ELSE customer_name END AS customer_name,
       CASE WHEN is_erased THEN 'erased-' || customer_id ELSE customer_email END AS customer_email,
       CASE WHEN is_erased THEN 'erased' ELSE customer_address END AS customer_address,
       CASE WHEN is_erased THEN DATE '1900-01-01' ELSE customer_birthday END AS customer_birthday,
       is_erased, count_order, customer_paid_money
FROM d_customer JOIN totals USING (customer_id)
