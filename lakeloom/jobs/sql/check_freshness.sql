SELECT 'silver_orders' AS dataset, max(_ingested_at) AS max_ingested_at,
       CAST(date_diff('microsecond', max(_ingested_at), TIMESTAMP '2018-10-20 00:00:00') AS DOUBLE) / 86400000000.0 AS age_days,
       coalesce(CAST(date_diff('microsecond', max(_ingested_at), TIMESTAMP '2018-10-20 00:00:00') AS DOUBLE) / 86400000000.0 < 7.0, FALSE) AS passed
FROM silver_orders
UNION ALL
SELECT 'fct_order_items' AS dataset, max(_ingested_at) AS max_ingested_at,
       CAST(date_diff('microsecond', max(_ingested_at), TIMESTAMP '2018-10-20 00:00:00') AS DOUBLE) / 86400000000.0 AS age_days,
       coalesce(CAST(date_diff('microsecond', max(_ingested_at), TIMESTAMP '2018-10-20 00:00:00') AS DOUBLE) / 86400000000.0 < 7.0, FALSE) AS passed
FROM fct_order_items
