WITH orders AS (
    SELECT 'wide' AS feed, order_id, order_created_date, (SELECT min(arrived_at) FROM arrivals_wide a WHERE a.order_id = o.order_id) AS arrived_at
    FROM craft_market_wide o
    UNION
    SELECT 'two_table' AS feed, order_id, order_created_date, (SELECT min(arrived_at) FROM arrivals_two_table a WHERE a.order_id = o.order_id) AS arrived_at
    FROM craft_market_orders_customers o
    UNION
    SELECT 'three_table' AS feed, order_id, order_created_date, (SELECT min(arrived_at) FROM arrivals_three_table a WHERE a.order_id = o.order_id) AS arrived_at
    FROM craft_market_orders o
    UNION
    SELECT 'external' AS feed, order_id, order_created_date, (SELECT min(arrived_at) FROM arrivals_external a WHERE a.order_id = o.order_id) AS arrived_at
    FROM craft_products_orders o
),
lags AS (
    SELECT feed, strftime(order_created_date, '%Y-%m') AS report_period,
           CAST(CAST(arrived_at AS DATE) - order_created_date AS INTEGER) AS lag_days
    FROM orders
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed, report_period ORDER BY lag_days NULLS LAST) AS place,
           count(lag_days) OVER (PARTITION BY feed, report_period) AS n_arrived
    FROM lags
)
SELECT feed, report_period, count(*) AS n_orders, count(lag_days) AS n_arrived,
       CAST(median(lag_days) AS DECIMAL(10, 1)) AS median_lag_days,
       min(lag_days) FILTER (WHERE 100 * place >= 95 * n_arrived) AS p95_lag_days,
       max(lag_days) AS max_lag_days
FROM ranked GROUP BY feed, report_period
