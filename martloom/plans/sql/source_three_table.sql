SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
       k.craftsman_id, k.craftsman_name, k.craftsman_address, k.craftsman_birthday, k.craftsman_email,
       o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
       c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
FROM craft_market_orders o
JOIN craft_market_craftsmans k ON o.craftsman_id = k.craftsman_id
JOIN craft_market_customers c ON o.customer_id = c.customer_id
