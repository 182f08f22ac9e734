SELECT *
FROM stg_orders
WHERE _ingested_at > (
    SELECT coalesce(max(_ingested_at), TIMESTAMP '1900-01-01 00:00:00') FROM orders_silver_before_cutoff
)
