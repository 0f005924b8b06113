-- Source orders behind each fact key; a record is in the report if it has the winning state.
records AS (
    SELECT 'wide' AS feed, order_id, product_name, product_description, product_price, craftsman_name, craftsman_email,
           customer_name, customer_email, order_created_date,
           order_completion_date, order_status
    FROM craft_market_wide
    UNION
    SELECT 'two_table', order_id, product_name, product_description, product_price, craftsman_name, craftsman_email,
           customer_name, customer_email, order_created_date,
           order_completion_date, order_status
    FROM craft_market_orders_customers JOIN craft_market_masters_products USING (product_id, craftsman_id)
    UNION
    SELECT 'three_table', order_id, product_name, product_description, product_price, craftsman_name, craftsman_email,
           customer_name, customer_email, order_created_date,
           order_completion_date, order_status
    FROM craft_market_orders JOIN craft_market_craftsmans USING (craftsman_id) JOIN craft_market_customers USING (customer_id)
    UNION
    SELECT 'external', order_id, product_name, product_description, product_price, craftsman_name, craftsman_email,
           customer_name, customer_email, order_created_date,
           order_completion_date, order_status
    FROM craft_products_orders JOIN external_customers USING (customer_id)
),
ranked AS (
    SELECT *, rank() OVER (
        PARTITION BY product_name, product_description, product_price, craftsman_name, craftsman_email,
           customer_name, customer_email, order_created_date
        ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) AS place
    FROM records
    WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
      AND product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
      AND customer_name IS NOT NULL AND customer_email IS NOT NULL
),
order_trace AS (
    SELECT product_name, product_description, product_price, craftsman_name, craftsman_email,
           customer_name, customer_email, order_created_date,
           strftime(order_created_date, '%Y-%m') AS report_period, feed, order_id, bool_or(place = 1) AS in_report
    FROM ranked GROUP BY ALL
)
