-- The mart a first refresh writes: the report with ids ranked by (customer_id, report_period).
mart AS (
    SELECT row_number() OVER (ORDER BY customer_id, report_period) AS id, *
    FROM customer_report
)
