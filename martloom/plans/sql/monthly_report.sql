-- The monthly report over order_detail (needs the warehouse CTEs before it).
monthly AS (
    SELECT customer_id, report_period,
           CAST(sum(product_price) AS BIGINT) AS customer_paid_money,
           CAST(CAST(sum(product_price) AS DECIMAL(38, 0)) * 0.10 AS DECIMAL(15, 2)) AS platform_received_money,
           count(*) AS count_order,
           CAST(CAST((200 * sum(product_price) + count(product_price)) // (2 * count(product_price)) AS DECIMAL(38, 0)) * 0.01
                AS DECIMAL(10, 2)) AS avg_price_order,
           CAST(median(diff_order_date) AS DECIMAL(10, 1)) AS median_time_order_completed,
           count(*) FILTER (WHERE order_status = 'created') AS count_order_created,
           count(*) FILTER (WHERE order_status = 'in progress') AS count_order_in_progress,
           count(*) FILTER (WHERE order_status = 'delivery') AS count_order_delivery,
           count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
           count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done
    FROM order_detail
    GROUP BY customer_id, report_period
),
top_category AS (
    SELECT customer_id, product_type AS top_product_category
    FROM (SELECT customer_id, product_type, count(*) AS n FROM order_detail GROUP BY customer_id, product_type)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_type ASC NULLS LAST) = 1
),
top_category_monthly AS (
    SELECT customer_id, report_period, product_type AS top_product_category
    FROM (SELECT customer_id, report_period, product_type, count(*) AS n
          FROM order_detail GROUP BY customer_id, report_period, product_type)
    QUALIFY row_number() OVER (PARTITION BY customer_id, report_period ORDER BY n DESC, product_type ASC NULLS LAST) = 1
),
top_craftsman AS (
    SELECT customer_id, craftsman_id AS top_craftsman_id
    FROM (SELECT customer_id, craftsman_id, count(*) AS n FROM order_detail GROUP BY customer_id, craftsman_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, craftsman_id ASC) = 1
),
customer_report AS (
    SELECT m.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
           m.customer_paid_money, m.platform_received_money, m.count_order, m.avg_price_order,
           m.median_time_order_completed, t.top_product_category, k.top_craftsman_id,
           m.count_order_created, m.count_order_in_progress, m.count_order_delivery,
           m.count_order_done, m.count_order_not_done, m.report_period
    FROM monthly m
    JOIN d_customer c ON m.customer_id = c.customer_id
    JOIN top_category t ON m.customer_id = t.customer_id
    JOIN top_craftsman k ON m.customer_id = k.customer_id
)
