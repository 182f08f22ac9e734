SELECT 'silver_orders' AS dataset, CAST(count(*) AS BIGINT) AS row_count, CAST(80000 AS BIGINT) AS lower, CAST(120000 AS BIGINT) AS upper,
       count(*) BETWEEN 80000 AND 120000 AS passed
FROM silver_orders
UNION ALL
SELECT 'fct_order_items' AS dataset, CAST(count(*) AS BIGINT) AS row_count, CAST(90000 AS BIGINT) AS lower, CAST(130000 AS BIGINT) AS upper,
       count(*) BETWEEN 90000 AND 130000 AS passed
FROM fct_order_items
UNION ALL
SELECT 'dim_customer' AS dataset, CAST(count(*) AS BIGINT) AS row_count, CAST(70000 AS BIGINT) AS lower, CAST(110000 AS BIGINT) AS upper,
       count(*) BETWEEN 70000 AND 110000 AS passed
FROM dim_customer
UNION ALL
SELECT 'fct_daily_sales' AS dataset, CAST(count(*) AS BIGINT) AS row_count, CAST(400 AS BIGINT) AS lower, CAST(800 AS BIGINT) AS upper,
       count(*) BETWEEN 400 AND 800 AS passed
FROM fct_daily_sales
