SELECT 'two_table' AS feed, o.order_id, 'catalogue' AS missing
FROM craft_market_orders_customers o
WHERE NOT EXISTS (SELECT 1 FROM craft_market_masters_products m
                  WHERE m.product_id = o.product_id AND m.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 'three_table', o.order_id, 'craftsman' FROM craft_market_orders o
WHERE NOT EXISTS (SELECT 1 FROM craft_market_craftsmans k WHERE k.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 'three_table', o.order_id, 'customer' FROM craft_market_orders o
WHERE NOT EXISTS (SELECT 1 FROM craft_market_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'external', o.order_id, 'customer' FROM craft_products_orders o
WHERE NOT EXISTS (SELECT 1 FROM external_customers c WHERE c.customer_id = o.customer_id)
