SELECT date_key, order_date, order_count, order_item_count, revenue, freight_amount, gross_amount,
       CASE WHEN order_count = 0 THEN 0.0 ELSE revenue / order_count END AS average_order_value,
       customer_count, canceled_item_count
FROM (
    SELECT date_key, order_date,
           CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
           CAST(count(*) AS BIGINT) AS order_item_count,
           CAST(sum(CAST(price AS DECIMAL(38, 10))) AS DOUBLE) AS revenue,
           CAST(sum(CAST(freight_value AS DECIMAL(38, 10))) AS DOUBLE) AS freight_amount,
           CAST(sum(CAST(gross_amount AS DECIMAL(38, 10))) AS DOUBLE) AS gross_amount,
           CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS customer_count,
           CAST(count(*) FILTER (WHERE order_status = 'canceled') AS BIGINT) AS canceled_item_count
    FROM fct_order_items
    GROUP BY date_key, order_date
) d
