WITH {staged_orders}
SELECT * FROM staged
