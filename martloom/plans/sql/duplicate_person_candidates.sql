WITH {warehouse_first_load},
people AS (
    SELECT 'customer' AS entity, customer_name AS name, customer_email AS email FROM d_customer
    UNION ALL
    SELECT 'craftsman', craftsman_name, craftsman_email FROM d_craftsman
),
normalised AS (
    SELECT entity,
           regexp_replace(regexp_replace(name, '^[\s\x{000B}\p{Z}\x{0085}]+|[\s\x{000B}\p{Z}\x{0085}]+$', '', 'g'),
                          '[\s\x{000B}\p{Z}\x{0085}]+', ' ', 'g') AS norm_name,
           lower(regexp_replace(email, '^[\s\x{000B}\p{Z}\x{0085}]+|[\s\x{000B}\p{Z}\x{0085}]+$', '', 'g')) AS norm_email
    FROM people
)
SELECT entity, norm_name, norm_email, count(*) AS n_variants
FROM normalised GROUP BY entity, norm_name, norm_email HAVING count(*) >= 2
