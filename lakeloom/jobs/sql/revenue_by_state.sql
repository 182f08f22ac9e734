SELECT d.customer_state,
       CAST(sum(CAST(f.price AS DECIMAL(38, 10))) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count,
       CAST(count(DISTINCT f.customer_sk) AS BIGINT) AS customer_count
FROM fct_order_items f
LEFT JOIN dim_customer d ON f.customer_sk = d.customer_sk
GROUP BY d.customer_state
