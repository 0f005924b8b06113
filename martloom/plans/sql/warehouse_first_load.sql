-- The warehouse after one load into an empty warehouse: ids are ranks in natural-key
-- order, and each key's winner is its greatest attribute tuple (NULL lowest).
{staged_orders},
d_craftsman AS (
    SELECT row_number() OVER (ORDER BY craftsman_name, craftsman_email) AS craftsman_id,
           craftsman_name, craftsman_address, craftsman_birthday, craftsman_email
    FROM (
        SELECT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday
        FROM staged
        WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY craftsman_name, craftsman_email
            ORDER BY craftsman_address DESC NULLS LAST, craftsman_birthday DESC NULLS LAST) = 1
    )
),
d_product AS (
    SELECT row_number() OVER (ORDER BY product_name, product_description, product_price) AS product_id,
           product_name, product_description, product_type, product_price
    FROM (
        SELECT product_name, product_description, product_price, product_type
        FROM staged
        WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY product_name, product_description, product_price
            ORDER BY product_type DESC NULLS LAST) = 1
    )
),
d_customer AS (
    SELECT row_number() OVER (ORDER BY customer_name, customer_email) AS customer_id,
           customer_name, customer_address, customer_birthday, customer_email
    FROM (
        SELECT customer_name, customer_email, customer_address, customer_birthday
        FROM staged
        WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY customer_name, customer_email
            ORDER BY customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST) = 1
    )
),
keyed AS (
    SELECT s.product_name, s.product_description, s.product_price,
           s.craftsman_name, s.craftsman_email, s.customer_name, s.customer_email,
           s.order_created_date, p.product_id, k.craftsman_id, c.customer_id,
           s.order_completion_date, s.order_status
    FROM staged s
    JOIN d_craftsman k ON s.craftsman_name = k.craftsman_name AND s.craftsman_email = k.craftsman_email
    JOIN d_product p ON s.product_name = p.product_name AND s.product_description = p.product_description
                    AND s.product_price = p.product_price
    JOIN d_customer c ON s.customer_name = c.customer_name AND s.customer_email = c.customer_email
),
f_order AS (
    SELECT product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status
    FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY product_id, craftsman_id, customer_id, order_created_date
        ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) = 1
),
order_detail AS (
    SELECT p.product_name, p.product_description, p.product_price,
           k.craftsman_name, k.craftsman_email, c.customer_name, c.customer_email,
           f.order_created_date, f.customer_id, f.craftsman_id, f.product_id,
           p.product_type, f.order_status,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS diff_order_date,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_craftsman k ON f.craftsman_id = k.craftsman_id
    JOIN d_customer c ON f.customer_id = c.customer_id
)
