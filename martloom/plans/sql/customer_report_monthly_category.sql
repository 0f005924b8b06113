WITH {warehouse_first_load}, {monthly_report}
SELECT r.customer_id, r.customer_name, r.customer_address, r.customer_birthday, r.customer_email,
       r.customer_paid_money, r.platform_received_money, r.count_order, r.avg_price_order,
       r.median_time_order_completed, t.top_product_category, r.top_craftsman_id,
       r.count_order_created, r.count_order_in_progress, r.count_order_delivery,
       r.count_order_done, r.count_order_not_done, r.report_period
FROM customer_report r
JOIN top_category_monthly t ON r.customer_id = t.customer_id AND r.report_period = t.report_period
