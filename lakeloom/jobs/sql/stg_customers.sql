SELECT
    CAST(customer_id AS VARCHAR) AS customer_id,
    CAST(customer_unique_id AS VARCHAR) AS customer_unique_id,
    CAST(customer_zip_code_prefix AS VARCHAR) AS customer_zip_code_prefix,
    CAST(customer_city AS VARCHAR) AS customer_city,
    CAST(customer_state AS VARCHAR) AS customer_state,
    TRY_CAST(order_date AS DATE) AS order_date,
    TRY_CAST(updated_at AS TIMESTAMP) AS updated_at,
    timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
    CAST(_source_file AS VARCHAR) AS _source_file,
    CAST(_batch_id AS VARCHAR) AS _batch_id
FROM bronze_customers
