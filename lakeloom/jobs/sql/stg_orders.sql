SELECT
    CAST(order_id AS VARCHAR) AS order_id,
    CAST(customer_id AS VARCHAR) AS customer_id,
    CAST(order_status AS VARCHAR) AS order_status,
    TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
    TRY_CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
    TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_date,
    TRY_CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
    TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date,
    TRY_CAST(order_date AS DATE) AS order_date,
    TRY_CAST(updated_at AS TIMESTAMP) AS updated_at,
    timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
    CAST(_source_file AS VARCHAR) AS _source_file,
    CAST(_batch_id AS VARCHAR) AS _batch_id
FROM bronze_orders
