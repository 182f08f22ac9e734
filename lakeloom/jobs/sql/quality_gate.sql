SELECT model, 'not_null' AS test, column_name, failures, passed FROM check_not_null
UNION ALL
SELECT model, 'unique', column_name, failures, passed FROM check_unique
UNION ALL
SELECT model, 'relationships', column_name, failures, passed FROM check_relationships
UNION ALL
SELECT m.model, 'accepted_values', m.column_name, CAST(coalesce(sum(a.rows), 0) AS BIGINT),
       coalesce(sum(a.rows), 0) = 0
FROM (VALUES ('silver_orders', 'order_status'), ('silver_order_payments', 'payment_type'), ('silver_customers', 'customer_state')) m(model, column_name)
LEFT JOIN check_accepted_values a ON a.model = m.model AND a.column_name = m.column_name
GROUP BY m.model, m.column_name
UNION ALL
SELECT model, 'between', column_name, failures, passed FROM check_value_ranges
UNION ALL
SELECT 'silver_orders', 'column_pair', 'order_delivered_customer_date', CAST(count(*) AS BIGINT), count(*) = 0
FROM check_delivered_after_purchase
UNION ALL
SELECT 'silver_orders', 'distinct_count', 'order_status', CAST(CASE WHEN passed THEN 0 ELSE 1 END AS BIGINT), passed
FROM check_status_distinct_count
UNION ALL
SELECT 'silver_order_reviews', 'mean_between', 'review_score', CAST(CASE WHEN passed THEN 0 ELSE 1 END AS BIGINT), passed
FROM check_review_score_mean
UNION ALL
SELECT 'silver_orders', 'recent_data', '_ingested_at', CAST(CASE WHEN passed THEN 0 ELSE 1 END AS BIGINT), passed
FROM check_recent_arrivals
UNION ALL
SELECT 'fct_order_items', 'row_count_equal', CAST(NULL AS VARCHAR), CAST(CASE WHEN passed THEN 0 ELSE 1 END AS BIGINT), passed
FROM check_fact_row_count_equal
UNION ALL
SELECT 'fct_order_items', 'gross_equals', 'gross_amount', CAST(count(*) AS BIGINT), count(*) = 0
FROM check_gross_reconciles
