SELECT max(_ingested_at) AS max_ingested_at, TIMESTAMP '2018-10-20 00:00:00' AS as_of,
       coalesce(max(_ingested_at) >= TIMESTAMP '2018-10-20 00:00:00' - INTERVAL 7 DAY, FALSE) AS passed
FROM silver_orders
