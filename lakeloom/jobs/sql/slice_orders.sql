SELECT * FROM bronze_orders WHERE order_id IN (SELECT order_id FROM hash_sample_orders)
