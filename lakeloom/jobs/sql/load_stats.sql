SELECT 'bronze_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(arg_max(updated_at, struct_pack(i := timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)), u := updated_at)) AS TIMESTAMP) AS last_updated_at,
       list_sort(list_distinct(list(_batch_id) FILTER (WHERE _batch_id IS NOT NULL))) AS batches
FROM bronze_orders
UNION ALL
SELECT 'bronze_order_items' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(arg_max(updated_at, struct_pack(i := timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)), u := updated_at)) AS TIMESTAMP) AS last_updated_at,
       list_sort(list_distinct(list(_batch_id) FILTER (WHERE _batch_id IS NOT NULL))) AS batches
FROM bronze_order_items
UNION ALL
SELECT 'bronze_order_payments' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(arg_max(updated_at, struct_pack(i := timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)), u := updated_at)) AS TIMESTAMP) AS last_updated_at,
       list_sort(list_distinct(list(_batch_id) FILTER (WHERE _batch_id IS NOT NULL))) AS batches
FROM bronze_order_payments
UNION ALL
SELECT 'bronze_order_reviews' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(arg_max(updated_at, struct_pack(i := timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)), u := updated_at)) AS TIMESTAMP) AS last_updated_at,
       list_sort(list_distinct(list(_batch_id) FILTER (WHERE _batch_id IS NOT NULL))) AS batches
FROM bronze_order_reviews
UNION ALL
SELECT 'bronze_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(arg_max(updated_at, struct_pack(i := timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)), u := updated_at)) AS TIMESTAMP) AS last_updated_at,
       list_sort(list_distinct(list(_batch_id) FILTER (WHERE _batch_id IS NOT NULL))) AS batches
FROM bronze_customers
UNION ALL
SELECT 'bronze_products' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(arg_max(updated_at, struct_pack(i := timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)), u := updated_at)) AS TIMESTAMP) AS last_updated_at,
       list_sort(list_distinct(list(_batch_id) FILTER (WHERE _batch_id IS NOT NULL))) AS batches
FROM bronze_products
UNION ALL
SELECT 'bronze_sellers' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(arg_max(updated_at, struct_pack(i := timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)), u := updated_at)) AS TIMESTAMP) AS last_updated_at,
       list_sort(list_distinct(list(_batch_id) FILTER (WHERE _batch_id IS NOT NULL))) AS batches
FROM bronze_sellers
UNION ALL
SELECT 'bronze_geolocation' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(arg_max(updated_at, struct_pack(i := timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)), u := updated_at)) AS TIMESTAMP) AS last_updated_at,
       list_sort(list_distinct(list(_batch_id) FILTER (WHERE _batch_id IS NOT NULL))) AS batches
FROM bronze_geolocation
UNION ALL
SELECT 'bronze_category_translation' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(arg_max(updated_at, struct_pack(i := timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)), u := updated_at)) AS TIMESTAMP) AS last_updated_at,
       list_sort(list_distinct(list(_batch_id) FILTER (WHERE _batch_id IS NOT NULL))) AS batches
FROM bronze_category_translation
