SELECT order_item_key, order_id, order_item_id, product_id, seller_id, shipping_limit_date, price,
       freight_value, order_date, updated_at, _ingested_at, _source_file, _batch_id, is_quarantined
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC NULLS LAST,
                 order_item_key DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST,
                 shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST,
                 order_date DESC NULLS LAST, _source_file DESC NULLS LAST, _batch_id DESC NULLS LAST,
                 is_quarantined DESC NULLS LAST
    ) AS rn
    FROM (
        SELECT order_id || '-' || CAST(order_item_id AS VARCHAR) AS order_item_key,
               order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
               order_date, updated_at, _ingested_at, _source_file, _batch_id,
               CAST(CASE WHEN price < 0 OR freight_value < 0 THEN 1 ELSE 0 END AS INTEGER) AS is_quarantined
        FROM stg_order_items
        WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
    ) c
) r
WHERE rn = 1
