SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       order_date, updated_at, _ingested_at, _source_file, _batch_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC NULLS LAST,
                 customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST,
                 customer_city DESC NULLS LAST, customer_state DESC NULLS LAST,
                 order_date DESC NULLS LAST, _source_file DESC NULLS LAST, _batch_id DESC NULLS LAST
    ) AS rn
    FROM (
        SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
               lower(trim(customer_city, ' ')) AS customer_city, upper(trim(customer_state, ' ')) AS customer_state,
               order_date, updated_at, _ingested_at, _source_file, _batch_id
        FROM stg_customers
        WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
    ) c
) r
WHERE rn = 1
