WITH {warehouse_first_load}, {monthly_report}, {first_load_mart}
SELECT rule, column_name, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'not_null' AS rule, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM mart
UNION ALL
SELECT 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'customer_address', count(*) FILTER (WHERE customer_address IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'customer_birthday', count(*) FILTER (WHERE customer_birthday IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'customer_email', count(*) FILTER (WHERE customer_email IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'customer_paid_money', count(*) FILTER (WHERE customer_paid_money IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'platform_received_money', count(*) FILTER (WHERE platform_received_money IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'count_order', count(*) FILTER (WHERE count_order IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'avg_price_order', count(*) FILTER (WHERE avg_price_order IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'top_product_category', count(*) FILTER (WHERE top_product_category IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'top_craftsman_id', count(*) FILTER (WHERE top_craftsman_id IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'count_order_created', count(*) FILTER (WHERE count_order_created IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'count_order_in_progress', count(*) FILTER (WHERE count_order_in_progress IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'count_order_delivery', count(*) FILTER (WHERE count_order_delivery IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'count_order_done', count(*) FILTER (WHERE count_order_done IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'count_order_not_done', count(*) FILTER (WHERE count_order_not_done IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'report_period', count(*) FILTER (WHERE report_period IS NULL) FROM mart
UNION ALL
SELECT 'unique', 'id', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM mart GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'unique', 'customer_id,report_period', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM mart GROUP BY customer_id, report_period HAVING count(*) > 1)
)
