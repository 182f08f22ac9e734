SELECT * FROM bronze_products WHERE product_id IN (SELECT product_id FROM slice_order_items)
