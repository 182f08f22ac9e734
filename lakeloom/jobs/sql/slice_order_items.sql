SELECT * FROM bronze_order_items
WHERE order_id IN (SELECT order_id FROM hash_sample_orders) AND product_id IS NOT NULL AND seller_id IS NOT NULL
