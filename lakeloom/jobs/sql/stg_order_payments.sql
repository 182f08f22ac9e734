SELECT
    CAST(order_id AS VARCHAR) AS order_id,
    TRY_CAST(payment_sequential AS INTEGER) AS payment_sequential,
    CAST(payment_type AS VARCHAR) AS payment_type,
    TRY_CAST(payment_installments AS INTEGER) AS payment_installments,
    TRY_CAST(payment_value AS DOUBLE) AS payment_value,
    TRY_CAST(order_date AS DATE) AS order_date,
    TRY_CAST(updated_at AS TIMESTAMP) AS updated_at,
    timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
    CAST(_source_file AS VARCHAR) AS _source_file,
    CAST(_batch_id AS VARCHAR) AS _batch_id
FROM bronze_order_payments
