WITH {order_trace}
SELECT * FROM order_trace
