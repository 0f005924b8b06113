WITH conformed AS (
    SELECT *, 1 AS bit FROM ({source_wide})
    UNION ALL SELECT *, 2 FROM ({source_two_table})
    UNION ALL SELECT *, 4 FROM ({source_three_table})
    UNION ALL SELECT *, 8 FROM ({source_external})
),
masks AS (
    SELECT bit_or(bit) AS mask FROM conformed
    GROUP BY order_id, order_created_date, order_completion_date, order_status,
             craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
             product_id, product_name, product_description, product_type, product_price,
             customer_id, customer_name, customer_address, customer_birthday, customer_email
)
SELECT concat_ws('+',
           CASE WHEN mask & 1 <> 0 THEN 'wide' END,
           CASE WHEN mask & 2 <> 0 THEN 'two_table' END,
           CASE WHEN mask & 4 <> 0 THEN 'three_table' END,
           CASE WHEN mask & 8 <> 0 THEN 'external' END) AS feeds,
       count(*) AS n_records
FROM masks GROUP BY mask
