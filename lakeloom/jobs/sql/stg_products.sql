SELECT
    CAST(product_id AS VARCHAR) AS product_id,
    CAST(product_category_name AS VARCHAR) AS product_category_name,
    TRY_CAST(round(TRY_CAST(product_name_lenght AS DOUBLE)) AS INTEGER) AS product_name_length,
    TRY_CAST(round(TRY_CAST(product_description_lenght AS DOUBLE)) AS INTEGER) AS product_description_length,
    TRY_CAST(round(TRY_CAST(product_photos_qty AS DOUBLE)) AS INTEGER) AS product_photos_qty,
    TRY_CAST(product_weight_g AS DOUBLE) AS product_weight_g,
    TRY_CAST(product_length_cm AS DOUBLE) AS product_length_cm,
    TRY_CAST(product_height_cm AS DOUBLE) AS product_height_cm,
    TRY_CAST(product_width_cm AS DOUBLE) AS product_width_cm,
    TRY_CAST(updated_at AS TIMESTAMP) AS updated_at,
    timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
    CAST(_source_file AS VARCHAR) AS _source_file,
    CAST(_batch_id AS VARCHAR) AS _batch_id
FROM bronze_products
