WITH RECURSIVE
records AS (
    SELECT 'market' AS system, customer_id, customer_email FROM ({source_wide})
    UNION ALL SELECT 'market', customer_id, customer_email FROM ({source_two_table})
    UNION ALL SELECT 'regional', customer_id, customer_email FROM ({source_three_table})
    UNION ALL SELECT 'external', customer_id, customer_email FROM ({source_external})
),
nodes AS (SELECT DISTINCT system, customer_id FROM records),
edges AS (
    SELECT DISTINCT system, customer_id,
           lower(regexp_replace(customer_email, '^[\s\x{000B}\p{Z}\x{0085}]+|[\s\x{000B}\p{Z}\x{0085}]+$', '', 'g')) AS email
    FROM records WHERE customer_email IS NOT NULL
),
reach(system, customer_id, email) AS (
    SELECT system, customer_id, email FROM edges
    UNION
    SELECT r.system, r.customer_id, b.email
    FROM reach r JOIN edges a ON a.email = r.email JOIN edges b ON b.system = a.system AND b.customer_id = a.customer_id
),
labels AS (SELECT system, customer_id, min(email) AS cluster_email FROM reach GROUP BY system, customer_id),
sizes AS (SELECT cluster_email, count(*) AS cluster_size FROM labels GROUP BY cluster_email)
SELECT n.system, n.customer_id, l.cluster_email, CAST(coalesce(s.cluster_size, 1) AS BIGINT) AS cluster_size
FROM nodes n
LEFT JOIN labels l ON l.system = n.system AND l.customer_id = n.customer_id
LEFT JOIN sizes s ON s.cluster_email = l.cluster_email
