WITH {warehouse_first_load},
sales AS (
    SELECT craftsman_name, craftsman_email, report_period, CAST(sum(product_price) AS BIGINT) AS sold_money
    FROM order_detail GROUP BY craftsman_id, craftsman_name, craftsman_email, report_period
)
SELECT report_period, craftsman_name, craftsman_email, sold_money, sales_rank
FROM (SELECT *, CAST(rank() OVER (PARTITION BY report_period ORDER BY sold_money DESC) AS INTEGER) AS sales_rank FROM sales)
WHERE sales_rank <= 10
