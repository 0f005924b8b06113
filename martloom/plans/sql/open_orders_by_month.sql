WITH {warehouse_first_load}
SELECT report_period, count(*) AS n_open,
       count(*) FILTER (WHERE order_status = 'delivery') AS n_delivery,
       CAST(sum(product_price) AS BIGINT) AS open_value
FROM order_detail
WHERE order_status IN ('created', 'in progress', 'delivery')
GROUP BY report_period
