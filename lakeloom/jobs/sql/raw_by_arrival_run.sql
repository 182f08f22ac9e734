SELECT 'bronze_orders' AS table_name, timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
       count(*) AS rows, count(DISTINCT _batch_id) AS batches
FROM bronze_orders GROUP BY ALL
UNION ALL
SELECT 'bronze_order_items' AS table_name, timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
       count(*) AS rows, count(DISTINCT _batch_id) AS batches
FROM bronze_order_items GROUP BY ALL
UNION ALL
SELECT 'bronze_order_payments' AS table_name, timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
       count(*) AS rows, count(DISTINCT _batch_id) AS batches
FROM bronze_order_payments GROUP BY ALL
UNION ALL
SELECT 'bronze_order_reviews' AS table_name, timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
       count(*) AS rows, count(DISTINCT _batch_id) AS batches
FROM bronze_order_reviews GROUP BY ALL
UNION ALL
SELECT 'bronze_customers' AS table_name, timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
       count(*) AS rows, count(DISTINCT _batch_id) AS batches
FROM bronze_customers GROUP BY ALL
UNION ALL
SELECT 'bronze_products' AS table_name, timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
       count(*) AS rows, count(DISTINCT _batch_id) AS batches
FROM bronze_products GROUP BY ALL
UNION ALL
SELECT 'bronze_sellers' AS table_name, timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
       count(*) AS rows, count(DISTINCT _batch_id) AS batches
FROM bronze_sellers GROUP BY ALL
UNION ALL
SELECT 'bronze_geolocation' AS table_name, timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
       count(*) AS rows, count(DISTINCT _batch_id) AS batches
FROM bronze_geolocation GROUP BY ALL
UNION ALL
SELECT 'bronze_category_translation' AS table_name, timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
       count(*) AS rows, count(DISTINCT _batch_id) AS batches
FROM bronze_category_translation GROUP BY ALL
