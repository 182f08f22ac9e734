SELECT
    CAST(order_id AS VARCHAR) AS order_id,
    TRY_CAST(order_item_id AS INTEGER) AS order_item_id,
    CAST(product_id AS VARCHAR) AS product_id,
    CAST(seller_id AS VARCHAR) AS seller_id,
    TRY_CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_date,
    TRY_CAST(price AS DOUBLE) AS price,
    TRY_CAST(freight_value AS DOUBLE) AS freight_value,
    TRY_CAST(order_date AS DATE) AS order_date,
    TRY_CAST(updated_at AS TIMESTAMP) AS updated_at,
    timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
    CAST(_source_file AS VARCHAR) AS _source_file,
    CAST(_batch_id AS VARCHAR) AS _batch_id
FROM bronze_order_items
