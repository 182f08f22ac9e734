SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_later,
       c.cohort_size,
       count(DISTINCT s.customer_unique_id) AS customers,
       coalesce(CAST(sum(CAST(s.price AS DECIMAL(38, 10))) AS DOUBLE), 0) AS revenue
FROM (
    SELECT cohort_month, count(*) AS cohort_size
    FROM (SELECT customer_unique_id, date_trunc('month', min(order_date)) AS cohort_month
          FROM fct_order_items WHERE customer_unique_id IS NOT NULL GROUP BY 1) p
    GROUP BY 1
) c
JOIN (
    SELECT unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH)) AS month
    FROM fct_order_items WHERE customer_unique_id IS NOT NULL
) m ON m.month >= c.cohort_month
LEFT JOIN (
    SELECT customer_unique_id, price, date_trunc('month', order_date) AS month,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_unique_id)) AS cohort_month
    FROM fct_order_items WHERE customer_unique_id IS NOT NULL
) s ON s.cohort_month = c.cohort_month AND s.month = m.month
GROUP BY 1, 2, 3
