SELECT product_category, freight_amount, revenue,
       CASE WHEN revenue = 0 THEN NULL ELSE freight_amount / revenue END AS freight_share
FROM (
    SELECT p.product_category,
           CAST(sum(CAST(f.freight_value AS DECIMAL(38, 10))) AS DOUBLE) AS freight_amount,
           CAST(sum(CAST(f.price AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
    FROM fct_order_items f
    JOIN dim_product p ON f.product_sk = p.product_sk
    GROUP BY p.product_category
) c
