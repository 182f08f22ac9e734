SELECT product_id, product_category_name, product_category_name_english, product_name_length,
       product_description_length, product_photos_qty, product_weight_g, product_length_cm,
       product_height_cm, product_width_cm, updated_at, _ingested_at, _source_file, _batch_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC NULLS LAST,
                 product_category_name DESC NULLS LAST, product_category_name_english DESC NULLS LAST,
                 product_name_length DESC NULLS LAST, product_description_length DESC NULLS LAST,
                 product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST,
                 product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST,
                 product_width_cm DESC NULLS LAST, _source_file DESC NULLS LAST, _batch_id DESC NULLS LAST
    ) AS rn
    FROM (
        SELECT p.product_id, p.product_category_name, t.product_category_name_english,
               p.product_name_length, p.product_description_length, p.product_photos_qty,
               p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
               p.updated_at, p._ingested_at, p._source_file, p._batch_id
        FROM stg_products p
        LEFT JOIN stg_product_category_translation t ON p.product_category_name = t.product_category_name
        WHERE p.product_id IS NOT NULL
    ) c
) r
WHERE rn = 1
