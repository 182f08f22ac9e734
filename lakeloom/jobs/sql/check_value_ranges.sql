SELECT 'silver_order_items' AS model, 'order_item_id' AS column_name, CAST(1.0 AS DOUBLE) AS min_value, CAST(30.0 AS DOUBLE) AS max_value,
       CAST(count(*) FILTER (WHERE order_item_id IS NOT NULL AND (order_item_id < 1.0 OR order_item_id > 30.0)) AS BIGINT) AS failures,
       count(*) FILTER (WHERE order_item_id IS NOT NULL AND (order_item_id < 1.0 OR order_item_id > 30.0)) = 0 AS passed
FROM silver_order_items
UNION ALL
SELECT 'silver_order_items' AS model, 'price' AS column_name, CAST(NULL AS DOUBLE) AS min_value, CAST(15000.0 AS DOUBLE) AS max_value,
       CAST(count(*) FILTER (WHERE price IS NOT NULL AND (price > 15000.0) AND is_quarantined = 0) AS BIGINT) AS failures,
       count(*) FILTER (WHERE price IS NOT NULL AND (price > 15000.0) AND is_quarantined = 0) = 0 AS passed
FROM silver_order_items
UNION ALL
SELECT 'silver_order_items' AS model, 'freight_value' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(2000.0 AS DOUBLE) AS max_value,
       CAST(count(*) FILTER (WHERE freight_value IS NOT NULL AND (freight_value < 0.0 OR freight_value > 2000.0) AND is_quarantined = 0) AS BIGINT) AS failures,
       count(*) FILTER (WHERE freight_value IS NOT NULL AND (freight_value < 0.0 OR freight_value > 2000.0) AND is_quarantined = 0) = 0 AS passed
FROM silver_order_items
UNION ALL
SELECT 'silver_order_payments' AS model, 'payment_value' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(20000.0 AS DOUBLE) AS max_value,
       CAST(count(*) FILTER (WHERE payment_value IS NOT NULL AND (payment_value < 0.0 OR payment_value > 20000.0)) AS BIGINT) AS failures,
       count(*) FILTER (WHERE payment_value IS NOT NULL AND (payment_value < 0.0 OR payment_value > 20000.0)) = 0 AS passed
FROM silver_order_payments
UNION ALL
SELECT 'silver_order_payments' AS model, 'payment_installments' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(24.0 AS DOUBLE) AS max_value,
       CAST(count(*) FILTER (WHERE payment_installments IS NOT NULL AND (payment_installments < 0.0 OR payment_installments > 24.0)) AS BIGINT) AS failures,
       count(*) FILTER (WHERE payment_installments IS NOT NULL AND (payment_installments < 0.0 OR payment_installments > 24.0)) = 0 AS passed
FROM silver_order_payments
UNION ALL
SELECT 'silver_order_reviews' AS model, 'review_score' AS column_name, CAST(1.0 AS DOUBLE) AS min_value, CAST(5.0 AS DOUBLE) AS max_value,
       CAST(count(*) FILTER (WHERE review_score IS NOT NULL AND (review_score < 1.0 OR review_score > 5.0)) AS BIGINT) AS failures,
       count(*) FILTER (WHERE review_score IS NOT NULL AND (review_score < 1.0 OR review_score > 5.0)) = 0 AS passed
FROM silver_order_reviews
UNION ALL
SELECT 'silver_products' AS model, 'product_weight_g' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(50000.0 AS DOUBLE) AS max_value,
       CAST(count(*) FILTER (WHERE product_weight_g IS NOT NULL AND (product_weight_g < 0.0 OR product_weight_g > 50000.0) AND product_weight_g IS NOT NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE product_weight_g IS NOT NULL AND (product_weight_g < 0.0 OR product_weight_g > 50000.0) AND product_weight_g IS NOT NULL) = 0 AS passed
FROM silver_products
