SELECT 'silver_orders' AS model, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE order_id IS NULL) = 0 AS passed
FROM silver_orders
UNION ALL
SELECT 'silver_orders' AS model, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed
FROM silver_orders
UNION ALL
SELECT 'silver_orders' AS model, 'order_date' AS column_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE order_date IS NULL) = 0 AS passed
FROM silver_orders
UNION ALL
SELECT 'silver_order_items' AS model, 'order_item_key' AS column_name, CAST(count(*) FILTER (WHERE order_item_key IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE order_item_key IS NULL) = 0 AS passed
FROM silver_order_items
UNION ALL
SELECT 'silver_order_items' AS model, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE order_id IS NULL) = 0 AS passed
FROM silver_order_items
UNION ALL
SELECT 'silver_order_items' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE product_id IS NULL) = 0 AS passed
FROM silver_order_items
UNION ALL
SELECT 'silver_order_items' AS model, 'seller_id' AS column_name, CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE seller_id IS NULL) = 0 AS passed
FROM silver_order_items
UNION ALL
SELECT 'silver_order_payments' AS model, 'payment_key' AS column_name, CAST(count(*) FILTER (WHERE payment_key IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE payment_key IS NULL) = 0 AS passed
FROM silver_order_payments
UNION ALL
SELECT 'silver_order_payments' AS model, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE order_id IS NULL) = 0 AS passed
FROM silver_order_payments
UNION ALL
SELECT 'silver_order_reviews' AS model, 'review_id' AS column_name, CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE review_id IS NULL) = 0 AS passed
FROM silver_order_reviews
UNION ALL
SELECT 'silver_order_reviews' AS model, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE order_id IS NULL) = 0 AS passed
FROM silver_order_reviews
UNION ALL
SELECT 'silver_order_reviews' AS model, 'review_score' AS column_name, CAST(count(*) FILTER (WHERE review_score IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE review_score IS NULL) = 0 AS passed
FROM silver_order_reviews
UNION ALL
SELECT 'silver_customers' AS model, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed
FROM silver_customers
UNION ALL
SELECT 'silver_customers' AS model, 'customer_unique_id' AS column_name, CAST(count(*) FILTER (WHERE customer_unique_id IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE customer_unique_id IS NULL) = 0 AS passed
FROM silver_customers
UNION ALL
SELECT 'silver_products' AS model, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE product_id IS NULL) = 0 AS passed
FROM silver_products
UNION ALL
SELECT 'silver_sellers' AS model, 'seller_id' AS column_name, CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE seller_id IS NULL) = 0 AS passed
FROM silver_sellers
UNION ALL
SELECT 'silver_geolocation' AS model, 'geolocation_zip_code_prefix' AS column_name, CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) = 0 AS passed
FROM silver_geolocation
UNION ALL
SELECT 'dim_customer' AS model, 'customer_sk' AS column_name, CAST(count(*) FILTER (WHERE customer_sk IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE customer_sk IS NULL) = 0 AS passed
FROM dim_customer
UNION ALL
SELECT 'dim_date' AS model, 'date_key' AS column_name, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE date_key IS NULL) = 0 AS passed
FROM dim_date
UNION ALL
SELECT 'dim_product' AS model, 'product_sk' AS column_name, CAST(count(*) FILTER (WHERE product_sk IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE product_sk IS NULL) = 0 AS passed
FROM dim_product
UNION ALL
SELECT 'fct_order_items' AS model, 'order_item_key' AS column_name, CAST(count(*) FILTER (WHERE order_item_key IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE order_item_key IS NULL) = 0 AS passed
FROM fct_order_items
UNION ALL
SELECT 'fct_order_items' AS model, 'price' AS column_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE price IS NULL) = 0 AS passed
FROM fct_order_items
UNION ALL
SELECT 'fct_daily_sales' AS model, 'date_key' AS column_name, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE date_key IS NULL) = 0 AS passed
FROM fct_daily_sales
UNION ALL
SELECT 'fct_daily_sales' AS model, 'revenue' AS column_name, CAST(count(*) FILTER (WHERE revenue IS NULL) AS BIGINT) AS failures,
       count(*) FILTER (WHERE revenue IS NULL) = 0 AS passed
FROM fct_daily_sales
