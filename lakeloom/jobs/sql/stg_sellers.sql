SELECT
    CAST(seller_id AS VARCHAR) AS seller_id,
    CAST(seller_zip_code_prefix AS VARCHAR) AS seller_zip_code_prefix,
    CAST(seller_city AS VARCHAR) AS seller_city,
    CAST(seller_state AS VARCHAR) AS seller_state,
    TRY_CAST(updated_at AS TIMESTAMP) AS updated_at,
    timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
    CAST(_source_file AS VARCHAR) AS _source_file,
    CAST(_batch_id AS VARCHAR) AS _batch_id
FROM bronze_sellers
