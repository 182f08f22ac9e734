SELECT payment_key, order_id, payment_sequential, payment_type, payment_installments, payment_value,
       order_date, updated_at, _ingested_at, _source_file, _batch_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, payment_sequential
        ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC NULLS LAST,
                 payment_key DESC NULLS LAST, payment_type DESC NULLS LAST,
                 payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST,
                 order_date DESC NULLS LAST, _source_file DESC NULLS LAST, _batch_id DESC NULLS LAST
    ) AS rn
    FROM (
        SELECT order_id || '-' || CAST(payment_sequential AS VARCHAR) AS payment_key,
               order_id, payment_sequential, lower(trim(payment_type, ' ')) AS payment_type,
               payment_installments, payment_value, order_date, updated_at, _ingested_at, _source_file, _batch_id
        FROM stg_order_payments
        WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
    ) c
) r
WHERE rn = 1
