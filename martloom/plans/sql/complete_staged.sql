-- Staged records with every natural-key column present.
complete AS (
    SELECT * FROM staged
    WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
      AND product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
      AND customer_name IS NOT NULL AND customer_email IS NOT NULL
)
