WITH {warehouse_first_load}, {monthly_report},
by_date AS (
    SELECT * FROM customer_profile_changes WHERE customer_email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_name, customer_email, changed_date ORDER BY change_id DESC) = 1
),
compared AS (
    SELECT *, row_number() OVER w AS number,
           lag(customer_address) OVER w IS DISTINCT FROM customer_address
           OR lag(customer_birthday) OVER w IS DISTINCT FROM customer_birthday AS differs
    FROM by_date WINDOW w AS (PARTITION BY customer_name, customer_email ORDER BY changed_date)
),
profiles AS (
    SELECT customer_name, customer_email, customer_address, customer_birthday,
           CASE WHEN number = 1 THEN DATE '1900-01-01' ELSE changed_date END AS valid_from,
           lead(changed_date) OVER (PARTITION BY customer_name, customer_email ORDER BY changed_date) AS valid_to
    FROM compared WHERE number = 1 OR differs
),
versions AS (
    SELECT c.customer_id, c.customer_name, c.customer_email, p.valid_from, p.valid_to, p.customer_address, p.customer_birthday
    FROM d_customer c JOIN profiles p USING (customer_name, customer_email)
    UNION ALL
    SELECT c.customer_id, c.customer_name, c.customer_email, DATE '1900-01-01', NULL, c.customer_address, c.customer_birthday
    FROM d_customer c ANTI JOIN profiles p USING (customer_name, customer_email)
)
SELECT v.customer_id, v.customer_name, v.customer_email, v.valid_from, v.valid_to, v.customer_address, v.customer_birthday,
       CAST(sum(product_price) AS BIGINT) AS customer_paid_money,
       CAST(CAST(sum(product_price) AS DECIMAL(38, 0)) * 0.10 AS DECIMAL(15, 2)) AS platform_received_money,
       count(*) AS count_order,
       CAST(CAST((200 * sum(product_price) + count(product_price)) // (2 * count(product_price)) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(10, 2)) AS avg_price_order,
       CAST(median(diff_order_date) AS DECIMAL(10, 1)) AS median_time_order_completed,
       any_value(t.top_product_category) AS top_product_category, any_value(k.top_craftsman_id) AS top_craftsman_id,
       count(*) FILTER (WHERE order_status = 'created') AS count_order_created,
       count(*) FILTER (WHERE order_status = 'in progress') AS count_order_in_progress,
       count(*) FILTER (WHERE order_status = 'delivery') AS count_order_delivery,
       count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
       count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done,
       o.report_period
FROM order_detail o
JOIN versions v ON o.customer_id = v.customer_id AND o.order_created_date >= v.valid_from
               AND (v.valid_to IS NULL OR o.order_created_date < v.valid_to)
JOIN top_category t ON o.customer_id = t.customer_id
JOIN top_craftsman k ON o.customer_id = k.customer_id
GROUP BY v.customer_id, v.customer_name, v.customer_email, v.valid_from, v.valid_to, v.customer_address, v.customer_birthday,
         o.report_period
