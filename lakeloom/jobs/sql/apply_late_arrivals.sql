SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       order_date, updated_at, _ingested_at, _source_file, _batch_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC NULLS LAST,
                 customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
                 order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
                 order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
                 order_estimated_delivery_date DESC NULLS LAST, order_date DESC NULLS LAST,
                 _source_file DESC NULLS LAST, _batch_id DESC NULLS LAST
    ) AS rn
    FROM (SELECT * FROM orders_silver_before_cutoff UNION ALL SELECT * FROM orders_batch_latest) u
) r
WHERE rn = 1
