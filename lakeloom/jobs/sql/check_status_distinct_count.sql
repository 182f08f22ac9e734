SELECT CAST(count(DISTINCT order_status) AS BIGINT) AS distinct_count, count(DISTINCT order_status) > 1 AS passed
FROM silver_orders
