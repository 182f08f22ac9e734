WITH folders AS (
    SELECT DISTINCT batch_id
    FROM (
        SELECT _batch_id AS batch_id FROM bronze_orders
        UNION SELECT _batch_id FROM bronze_order_items
        UNION SELECT _batch_id FROM bronze_order_payments
        UNION SELECT _batch_id FROM bronze_order_reviews
        UNION SELECT _batch_id FROM bronze_customers
    ) b
    WHERE batch_id IS NOT NULL AND batch_id <> '_reference'
)
SELECT 'backfill_fresh' AS case_name, 1 AS position, '_reference' AS batch_id
UNION ALL
SELECT 'backfill_fresh', CAST(1 + row_number() OVER (ORDER BY batch_id) AS INTEGER), batch_id
FROM folders WHERE batch_id <= '2018-06-30'
UNION ALL
SELECT 'once_after_backfill', 1, min(batch_id) FROM folders WHERE batch_id > '2018-06-30' HAVING count(*) > 0
UNION ALL
SELECT 'all_after_backfill', CAST(row_number() OVER (ORDER BY batch_id) AS INTEGER), batch_id
FROM folders WHERE batch_id > '2018-06-30'
