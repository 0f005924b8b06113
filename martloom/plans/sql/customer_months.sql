-- Distinct (customer, month) pairs with the customer's first month.
customer_months AS (
    SELECT customer_id, report_period, min(report_period) OVER (PARTITION BY customer_id) AS first_period
    FROM (SELECT DISTINCT customer_id, report_period FROM order_detail)
)
