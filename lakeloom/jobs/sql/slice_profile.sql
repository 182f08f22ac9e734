SELECT
    (SELECT CAST(count(*) AS BIGINT) FROM hash_sample_orders) AS orders_sampled,
    (SELECT CAST(count(DISTINCT order_status) AS BIGINT) FROM slice_orders) AS distinct_order_status,
    (SELECT CAST(min(review_score) AS BIGINT) FROM bronze_order_reviews WHERE order_id IN (SELECT order_id FROM hash_sample_orders)) AS review_score_min,
    (SELECT CAST(max(review_score) AS BIGINT) FROM bronze_order_reviews WHERE order_id IN (SELECT order_id FROM hash_sample_orders)) AS review_score_max,
    (SELECT round(avg(CAST(review_score AS DOUBLE)), 4) FROM bronze_order_reviews WHERE order_id IN (SELECT order_id FROM hash_sample_orders)) AS review_score_avg,
    (SELECT CAST(count(DISTINCT customer_state) AS BIGINT) FROM slice_customers) AS distinct_customer_state,
    (SELECT min(_ingested_at) FROM slice_orders) AS min_ingested_at,
    (SELECT max(_ingested_at) FROM slice_orders) AS max_ingested_at
