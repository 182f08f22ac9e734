SELECT DISTINCT TRY_CAST(batch_id AS DATE) AS batch_date,
       CASE WHEN TRY_CAST(batch_id AS DATE) <= DATE '2018-06-30' THEN 'backfill' ELSE 'queued' END AS phase
FROM (
    SELECT _batch_id AS batch_id FROM bronze_orders
    UNION SELECT _batch_id FROM bronze_order_items
    UNION SELECT _batch_id FROM bronze_order_payments
    UNION SELECT _batch_id FROM bronze_order_reviews
    UNION SELECT _batch_id FROM bronze_customers
) b
WHERE batch_id IS NOT NULL AND batch_id <> '_reference' AND TRY_CAST(batch_id AS DATE) IS NOT NULL
