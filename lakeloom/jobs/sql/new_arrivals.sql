SELECT b.*
FROM bronze_orders b
WHERE timezone('UTC', TRY_CAST(b._ingested_at AS TIMESTAMPTZ)) > (
    SELECT coalesce(max(_ingested_at), TIMESTAMP '1900-01-01 00:00:00') FROM orders_silver_before_cutoff
)
