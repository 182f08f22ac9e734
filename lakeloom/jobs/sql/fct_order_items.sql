SELECT i.order_item_key, i.order_id, i.order_item_id, o.customer_id, c.customer_unique_id,
       c.customer_unique_id AS customer_sk, i.product_id, i.product_id AS product_sk, i.seller_id,
       o.order_status, i.order_date,
       CAST(year(i.order_date) * 10000 + month(i.order_date) * 100 + day(i.order_date) AS INTEGER) AS date_key,
       o.order_purchase_timestamp, i.price, i.freight_value, i.price + i.freight_value AS gross_amount,
       i.updated_at, i._ingested_at
FROM silver_order_items i
JOIN silver_orders o ON i.order_id = o.order_id
LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
WHERE i.is_quarantined = 0 AND i.price >= 0 AND i.freight_value >= 0
