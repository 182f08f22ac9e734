SELECT 'silver_orders' AS model, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM (SELECT order_id FROM silver_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1) d
UNION ALL
SELECT 'silver_order_items' AS model, 'order_item_key' AS column_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM (SELECT order_item_key FROM silver_order_items WHERE order_item_key IS NOT NULL GROUP BY order_item_key HAVING count(*) > 1) d
UNION ALL
SELECT 'silver_order_payments' AS model, 'payment_key' AS column_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM (SELECT payment_key FROM silver_order_payments WHERE payment_key IS NOT NULL GROUP BY payment_key HAVING count(*) > 1) d
UNION ALL
SELECT 'silver_order_reviews' AS model, 'review_id' AS column_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM (SELECT review_id FROM silver_order_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1) d
UNION ALL
SELECT 'silver_customers' AS model, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM (SELECT customer_id FROM silver_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) d
UNION ALL
SELECT 'silver_products' AS model, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM (SELECT product_id FROM silver_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) d
UNION ALL
SELECT 'silver_sellers' AS model, 'seller_id' AS column_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM (SELECT seller_id FROM silver_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1) d
UNION ALL
SELECT 'silver_geolocation' AS model, 'geolocation_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM (SELECT geolocation_zip_code_prefix FROM silver_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY geolocation_zip_code_prefix HAVING count(*) > 1) d
UNION ALL
SELECT 'dim_customer' AS model, 'customer_sk' AS column_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM (SELECT customer_sk FROM dim_customer WHERE customer_sk IS NOT NULL GROUP BY customer_sk HAVING count(*) > 1) d
UNION ALL
SELECT 'dim_date' AS model, 'date_key' AS column_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1) d
UNION ALL
SELECT 'dim_product' AS model, 'product_sk' AS column_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM (SELECT product_sk FROM dim_product WHERE product_sk IS NOT NULL GROUP BY product_sk HAVING count(*) > 1) d
UNION ALL
SELECT 'fct_order_items' AS model, 'order_item_key' AS column_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM (SELECT order_item_key FROM fct_order_items WHERE order_item_key IS NOT NULL GROUP BY order_item_key HAVING count(*) > 1) d
UNION ALL
SELECT 'fct_daily_sales' AS model, 'date_key' AS column_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM (SELECT date_key FROM fct_daily_sales WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1) d
