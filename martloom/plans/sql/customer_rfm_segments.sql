WITH {warehouse_first_load},
scored AS (
    SELECT customer_name, customer_email,
           CAST(DATE '2025-01-01' - max(order_created_date) AS INTEGER) AS recency_days,
           count(*) AS frequency, CAST(sum(product_price) AS BIGINT) AS monetary
    FROM order_detail WHERE order_created_date <= DATE '2025-01-01'
    GROUP BY customer_name, customer_email
)
SELECT *,
       CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY frequency) - 1)) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY monetary) - 1)) // count(*) OVER () AS INTEGER) AS m_score
FROM scored
