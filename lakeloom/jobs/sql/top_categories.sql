SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_category ASC) AS INTEGER) AS category_rank,
       product_category, revenue, order_item_count
FROM (
    SELECT p.product_category,
           CAST(sum(CAST(f.price AS DECIMAL(38, 10))) AS DOUBLE) AS revenue,
           CAST(count(*) AS BIGINT) AS order_item_count
    FROM fct_order_items f
    JOIN dim_product p ON f.product_sk = p.product_sk
    GROUP BY p.product_category
) c
QUALIFY category_rank <= 10
