SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, updated_at, _ingested_at,
       _source_file, _batch_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY seller_id
        ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC NULLS LAST,
                 seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST,
                 seller_state DESC NULLS LAST, _source_file DESC NULLS LAST, _batch_id DESC NULLS LAST
    ) AS rn
    FROM (
        SELECT seller_id, seller_zip_code_prefix, lower(trim(seller_city, ' ')) AS seller_city,
               upper(trim(seller_state, ' ')) AS seller_state, updated_at, _ingested_at, _source_file, _batch_id
        FROM stg_sellers
        WHERE seller_id IS NOT NULL
    ) c
) r
WHERE rn = 1
