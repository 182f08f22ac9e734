SELECT * FROM orders_silver_before_cutoff t
WHERE NOT EXISTS (SELECT 1 FROM orders_batch_latest b WHERE b.order_id = t.order_id)
UNION ALL
SELECT * FROM orders_batch_latest
