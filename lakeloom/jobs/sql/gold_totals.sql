SELECT
    (SELECT CAST(count(*) AS BIGINT) FROM fct_order_items) AS item_count,
    (SELECT CAST(count(*) AS BIGINT) FROM dim_customer) AS customer_count,
    (SELECT CAST(count(*) AS BIGINT) FROM fct_daily_sales) AS sales_days,
    (SELECT coalesce(CAST(sum(CAST(price AS DECIMAL(38, 10))) AS DOUBLE), 0.0) FROM fct_order_items) AS revenue
