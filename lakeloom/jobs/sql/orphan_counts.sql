SELECT 'order_items.order_id' AS edge, CAST(count(*) AS BIGINT) AS orphans FROM slice_order_items x
WHERE NOT EXISTS (SELECT 1 FROM slice_orders p WHERE p.order_id = x.order_id)
UNION ALL
SELECT 'order_payments.order_id', CAST(count(*) AS BIGINT)
FROM (SELECT * FROM bronze_order_payments WHERE order_id IN (SELECT order_id FROM hash_sample_orders)) x
WHERE NOT EXISTS (SELECT 1 FROM slice_orders p WHERE p.order_id = x.order_id)
UNION ALL
SELECT 'order_reviews.order_id', CAST(count(*) AS BIGINT)
FROM (SELECT * FROM bronze_order_reviews WHERE order_id IN (SELECT order_id FROM hash_sample_orders)) x
WHERE NOT EXISTS (SELECT 1 FROM slice_orders p WHERE p.order_id = x.order_id)
UNION ALL
SELECT 'orders.customer_id', CAST(count(*) AS BIGINT) FROM slice_orders x
WHERE NOT EXISTS (SELECT 1 FROM slice_customers p WHERE p.customer_id = x.customer_id)
UNION ALL
SELECT 'order_items.product_id', CAST(count(*) AS BIGINT) FROM slice_order_items x
WHERE NOT EXISTS (SELECT 1 FROM slice_products p WHERE p.product_id = x.product_id)
UNION ALL
SELECT 'order_items.seller_id', CAST(count(*) AS BIGINT) FROM slice_order_items x
WHERE NOT EXISTS (SELECT 1 FROM slice_sellers p WHERE p.seller_id = x.seller_id)
