WITH {warehouse_first_load}
SELECT * FROM order_detail
