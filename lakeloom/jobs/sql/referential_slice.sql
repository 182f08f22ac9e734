SELECT 'orders' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM slice_orders
UNION ALL SELECT 'order_items', CAST(count(*) AS BIGINT) FROM slice_order_items
UNION ALL SELECT 'order_payments', CAST(count(*) AS BIGINT) FROM bronze_order_payments WHERE order_id IN (SELECT order_id FROM hash_sample_orders)
UNION ALL SELECT 'order_reviews', CAST(count(*) AS BIGINT) FROM bronze_order_reviews WHERE order_id IN (SELECT order_id FROM hash_sample_orders)
UNION ALL SELECT 'customers', CAST(count(*) AS BIGINT) FROM slice_customers
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM slice_products
UNION ALL SELECT 'sellers', CAST(count(*) AS BIGINT) FROM slice_sellers
UNION ALL SELECT 'category_translation', CAST(count(*) AS BIGINT) FROM bronze_category_translation
    WHERE product_category_name IN (SELECT product_category_name FROM slice_products WHERE product_category_name IS NOT NULL)
UNION ALL SELECT 'geolocation', CAST(count(*) AS BIGINT) FROM slice_geolocation
