SELECT 'silver_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM silver_orders
UNION ALL
SELECT 'silver_order_items' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM silver_order_items
UNION ALL
SELECT 'silver_order_payments' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM silver_order_payments
UNION ALL
SELECT 'silver_order_reviews' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM silver_order_reviews
UNION ALL
SELECT 'silver_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM silver_customers
UNION ALL
SELECT 'silver_products' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM silver_products
UNION ALL
SELECT 'silver_sellers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM silver_sellers
UNION ALL
SELECT 'silver_geolocation' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM silver_geolocation
UNION ALL
SELECT 'silver_quarantine_order_items' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM silver_quarantine_order_items
UNION ALL
SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_date
UNION ALL
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_customer
UNION ALL
SELECT 'dim_product' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_product
UNION ALL
SELECT 'fct_order_items' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM fct_order_items
UNION ALL
SELECT 'fct_daily_sales' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM fct_daily_sales
