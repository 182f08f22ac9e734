SELECT
    CAST(product_category_name AS VARCHAR) AS product_category_name,
    CAST(product_category_name_english AS VARCHAR) AS product_category_name_english,
    TRY_CAST(updated_at AS TIMESTAMP) AS updated_at,
    timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
    CAST(_source_file AS VARCHAR) AS _source_file,
    CAST(_batch_id AS VARCHAR) AS _batch_id
FROM bronze_category_translation
