SELECT s.seller_id, s.seller_state,
       (SELECT count(DISTINCT f.order_id) FROM fct_order_items f WHERE f.seller_id = s.seller_id) AS order_count,
       coalesce((SELECT CAST(sum(CAST(f.price AS DECIMAL(38, 10))) AS DOUBLE) FROM fct_order_items f WHERE f.seller_id = s.seller_id), 0) AS revenue,
       (SELECT avg(CASE WHEN CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) THEN 1.0
                        WHEN CAST(o.order_delivered_customer_date AS DATE) <= CAST(o.order_estimated_delivery_date AS DATE) THEN 0.0 END)
        FROM silver_orders o WHERE o.order_id IN (SELECT f.order_id FROM fct_order_items f WHERE f.seller_id = s.seller_id)) AS late_share,
       (SELECT avg(r.review_score) FROM silver_order_reviews r
        WHERE r.order_id IN (SELECT f.order_id FROM fct_order_items f WHERE f.seller_id = s.seller_id)) AS mean_review_score
FROM silver_sellers s
