WITH {staged_orders}
SELECT *,
       concat_ws(',',
           CASE WHEN craftsman_name IS NULL OR craftsman_email IS NULL THEN 'craftsman' END,
           CASE WHEN product_name IS NULL OR product_description IS NULL OR product_price IS NULL THEN 'product' END,
           CASE WHEN customer_name IS NULL OR customer_email IS NULL THEN 'customer' END) AS reject_reason
FROM staged
WHERE craftsman_name IS NULL OR craftsman_email IS NULL
   OR product_name IS NULL OR product_description IS NULL OR product_price IS NULL
   OR customer_name IS NULL OR customer_email IS NULL
