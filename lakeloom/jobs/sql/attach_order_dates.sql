SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.shipping_limit_date, l.price, l.freight_value,
       o.order_date, coalesce(TRY_CAST(l.shipping_limit_date AS TIMESTAMP), o.updated_at) AS updated_at
FROM (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM bronze_order_items
) l
LEFT JOIN silver_orders o ON o.order_id = l.order_id
