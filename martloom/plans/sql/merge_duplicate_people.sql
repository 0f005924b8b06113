WITH {warehouse_first_load},
people AS (
    SELECT p.product_name, p.product_description, p.product_price,
           regexp_replace(regexp_replace(k.craftsman_name, '^[\s\x{000B}\p{Z}\x{0085}]+|[\s\x{000B}\p{Z}\x{0085}]+$', '', 'g'), '[\s\x{000B}\p{Z}\x{0085}]+', ' ', 'g') AS craftsman_norm_name,
           lower(regexp_replace(k.craftsman_email, '^[\s\x{000B}\p{Z}\x{0085}]+|[\s\x{000B}\p{Z}\x{0085}]+$', '', 'g')) AS craftsman_norm_email,
           regexp_replace(regexp_replace(c.customer_name, '^[\s\x{000B}\p{Z}\x{0085}]+|[\s\x{000B}\p{Z}\x{0085}]+$', '', 'g'), '[\s\x{000B}\p{Z}\x{0085}]+', ' ', 'g') AS customer_norm_name,
           lower(regexp_replace(c.customer_email, '^[\s\x{000B}\p{Z}\x{0085}]+|[\s\x{000B}\p{Z}\x{0085}]+$', '', 'g')) AS customer_norm_email,
           f.order_created_date, f.order_completion_date, f.order_status
    FROM f_order f
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_craftsman k ON f.craftsman_id = k.craftsman_id
    JOIN d_customer c ON f.customer_id = c.customer_id
)
SELECT * FROM people
QUALIFY row_number() OVER (
    PARTITION BY product_name, product_description, product_price, craftsman_norm_name, craftsman_norm_email,
                 customer_norm_name, customer_norm_email, order_created_date
    ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) = 1
