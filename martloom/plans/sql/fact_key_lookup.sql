WITH {warehouse_first_load}
SELECT * FROM keyed
