WITH {warehouse_first_load}
SELECT p.product_name, p.product_description, p.product_price,
       k.craftsman_name, k.craftsman_email, c.customer_name, c.customer_email,
       f.order_created_date, f.order_completion_date, f.order_status,
       TIMESTAMP '2025-01-01 00:00:00' AS load_dttm
FROM f_order f
JOIN d_product p ON f.product_id = p.product_id
JOIN d_craftsman k ON f.craftsman_id = k.craftsman_id
JOIN d_customer c ON f.customer_id = c.customer_id
