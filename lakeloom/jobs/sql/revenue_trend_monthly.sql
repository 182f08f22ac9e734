SELECT CAST(year(order_date) AS BIGINT) AS year_number, CAST(month(order_date) AS BIGINT) AS month_number,
       CAST(sum(CAST(revenue AS DECIMAL(38, 10))) AS DOUBLE) AS revenue,
       CAST(sum(order_count) AS BIGINT) AS order_count,
       CAST(sum(order_item_count) AS BIGINT) AS order_item_count
FROM fct_daily_sales
GROUP BY 1, 2
