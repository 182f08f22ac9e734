SELECT 'silver_order_items' AS model, 'order_id' AS column_name, 'silver_orders' AS parent_model, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM silver_order_items x
WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_orders y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'silver_order_items' AS model, 'product_id' AS column_name, 'silver_products' AS parent_model, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM silver_order_items x
WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_products y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'silver_order_items' AS model, 'seller_id' AS column_name, 'silver_sellers' AS parent_model, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM silver_order_items x
WHERE x.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_sellers y WHERE y.seller_id = x.seller_id)
UNION ALL
SELECT 'silver_order_payments' AS model, 'order_id' AS column_name, 'silver_orders' AS parent_model, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM silver_order_payments x
WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_orders y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'silver_order_reviews' AS model, 'order_id' AS column_name, 'silver_orders' AS parent_model, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM silver_order_reviews x
WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_orders y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'fct_order_items' AS model, 'customer_sk' AS column_name, 'dim_customer' AS parent_model, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM fct_order_items x
WHERE x.customer_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer y WHERE y.customer_sk = x.customer_sk)
UNION ALL
SELECT 'fct_order_items' AS model, 'product_sk' AS column_name, 'dim_product' AS parent_model, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM fct_order_items x
WHERE x.product_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product y WHERE y.product_sk = x.product_sk)
UNION ALL
SELECT 'fct_order_items' AS model, 'date_key' AS column_name, 'dim_date' AS parent_model, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM fct_order_items x
WHERE x.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date y WHERE y.date_key = x.date_key)
