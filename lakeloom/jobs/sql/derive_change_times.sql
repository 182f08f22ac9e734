SELECT *,
       CAST(TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS DATE) AS order_date,
       coalesce(greatest(TRY_CAST(order_purchase_timestamp AS TIMESTAMP), TRY_CAST(order_approved_at AS TIMESTAMP),
                         TRY_CAST(order_delivered_carrier_date AS TIMESTAMP), TRY_CAST(order_delivered_customer_date AS TIMESTAMP),
                         TRY_CAST(order_estimated_delivery_date AS TIMESTAMP)),
                TRY_CAST(order_purchase_timestamp AS TIMESTAMP)) AS updated_at
FROM (
    SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    FROM bronze_orders
    WHERE order_id IS NOT NULL
) s
