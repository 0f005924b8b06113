SELECT table_name, check_name, CAST(n_rows AS BIGINT) AS n_rows FROM (
SELECT 'craft_market_wide' AS table_name, 'repeated_rows' AS check_name,
       (SELECT count(*) FROM craft_market_wide) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_created_date, order_completion_date, order_status, craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price, customer_id, customer_name, customer_address, customer_birthday, customer_email FROM craft_market_wide)) AS n_rows
UNION ALL
SELECT 'craft_market_wide', 'null_email', count(*) FILTER (WHERE craftsman_email IS NULL OR customer_email IS NULL) FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide', 'null_price', count(*) FILTER (WHERE product_price IS NULL) FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide', 'null_status', count(*) FILTER (WHERE order_status IS NULL) FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide', 'unknown_status', count(*) FILTER (WHERE order_status NOT IN ('created', 'in progress', 'delivery', 'done')) FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide', 'completion_before_created', count(*) FILTER (WHERE order_completion_date < order_created_date) FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide', 'completion_not_done', count(*) FILTER (WHERE order_completion_date IS NOT NULL AND order_status IS DISTINCT FROM 'done') FROM craft_market_wide
UNION ALL
SELECT 'craft_market_masters_products' AS table_name, 'repeated_rows' AS check_name,
       (SELECT count(*) FROM craft_market_masters_products) - (SELECT count(*) FROM (SELECT DISTINCT craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price FROM craft_market_masters_products)) AS n_rows
UNION ALL
SELECT 'craft_market_masters_products', 'null_email', count(*) FILTER (WHERE craftsman_email IS NULL) FROM craft_market_masters_products
UNION ALL
SELECT 'craft_market_masters_products', 'null_price', count(*) FILTER (WHERE product_price IS NULL) FROM craft_market_masters_products
UNION ALL
SELECT 'craft_market_orders_customers' AS table_name, 'repeated_rows' AS check_name,
       (SELECT count(*) FROM craft_market_orders_customers) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_created_date, order_completion_date, order_status, customer_id, customer_name, customer_address, customer_birthday, customer_email, product_id, craftsman_id FROM craft_market_orders_customers)) AS n_rows
UNION ALL
SELECT 'craft_market_orders_customers', 'null_email', count(*) FILTER (WHERE customer_email IS NULL) FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers', 'null_status', count(*) FILTER (WHERE order_status IS NULL) FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers', 'unknown_status', count(*) FILTER (WHERE order_status NOT IN ('created', 'in progress', 'delivery', 'done')) FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers', 'completion_before_created', count(*) FILTER (WHERE order_completion_date < order_created_date) FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers', 'completion_not_done', count(*) FILTER (WHERE order_completion_date IS NOT NULL AND order_status IS DISTINCT FROM 'done') FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers', 'orphan_reference', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM craft_market_masters_products m WHERE m.product_id = t.product_id AND m.craftsman_id = t.craftsman_id)) FROM craft_market_orders_customers t
UNION ALL
SELECT 'craft_market_orders' AS table_name, 'repeated_rows' AS check_name,
       (SELECT count(*) FROM craft_market_orders) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_created_date, order_completion_date, order_status, product_id, product_name, product_description, product_type, product_price, craftsman_id, customer_id FROM craft_market_orders)) AS n_rows
UNION ALL
SELECT 'craft_market_orders', 'null_price', count(*) FILTER (WHERE product_price IS NULL) FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders', 'null_status', count(*) FILTER (WHERE order_status IS NULL) FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders', 'unknown_status', count(*) FILTER (WHERE order_status NOT IN ('created', 'in progress', 'delivery', 'done')) FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders', 'completion_before_created', count(*) FILTER (WHERE order_completion_date < order_created_date) FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders', 'completion_not_done', count(*) FILTER (WHERE order_completion_date IS NOT NULL AND order_status IS DISTINCT FROM 'done') FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders', 'orphan_reference', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM craft_market_craftsmans k WHERE k.craftsman_id = t.craftsman_id) OR NOT EXISTS (SELECT 1 FROM craft_market_customers c WHERE c.customer_id = t.customer_id)) FROM craft_market_orders t
UNION ALL
SELECT 'craft_market_craftsmans' AS table_name, 'repeated_rows' AS check_name,
       (SELECT count(*) FROM craft_market_craftsmans) - (SELECT count(*) FROM (SELECT DISTINCT craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_craftsmans)) AS n_rows
UNION ALL
SELECT 'craft_market_craftsmans', 'null_email', count(*) FILTER (WHERE craftsman_email IS NULL) FROM craft_market_craftsmans
UNION ALL
SELECT 'craft_market_customers' AS table_name, 'repeated_rows' AS check_name,
       (SELECT count(*) FROM craft_market_customers) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_name, customer_address, customer_birthday, customer_email FROM craft_market_customers)) AS n_rows
UNION ALL
SELECT 'craft_market_customers', 'null_email', count(*) FILTER (WHERE customer_email IS NULL) FROM craft_market_customers
UNION ALL
SELECT 'craft_products_orders' AS table_name, 'repeated_rows' AS check_name,
       (SELECT count(*) FROM craft_products_orders) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_created_date, order_completion_date, order_status, craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price, customer_id FROM craft_products_orders)) AS n_rows
UNION ALL
SELECT 'craft_products_orders', 'null_email', count(*) FILTER (WHERE craftsman_email IS NULL) FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders', 'null_price', count(*) FILTER (WHERE product_price IS NULL) FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders', 'null_status', count(*) FILTER (WHERE order_status IS NULL) FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders', 'unknown_status', count(*) FILTER (WHERE order_status NOT IN ('created', 'in progress', 'delivery', 'done')) FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders', 'completion_before_created', count(*) FILTER (WHERE order_completion_date < order_created_date) FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders', 'completion_not_done', count(*) FILTER (WHERE order_completion_date IS NOT NULL AND order_status IS DISTINCT FROM 'done') FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders', 'orphan_reference', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM external_customers c WHERE c.customer_id = t.customer_id)) FROM craft_products_orders t
UNION ALL
SELECT 'external_customers' AS table_name, 'repeated_rows' AS check_name,
       (SELECT count(*) FROM external_customers) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_name, customer_address, customer_birthday, customer_email FROM external_customers)) AS n_rows
UNION ALL
SELECT 'external_customers', 'null_email', count(*) FILTER (WHERE customer_email IS NULL) FROM external_customers
)
