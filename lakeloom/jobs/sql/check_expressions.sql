SELECT check_name, model, failures, failures = 0 AS passed
FROM (
    SELECT 'lines_complete' AS check_name, 'silver_order_items' AS model, count(*) AS failures
    FROM (SELECT order_id FROM silver_order_items GROUP BY order_id HAVING max(order_item_id) <> count(*)) i
    UNION ALL
    SELECT 'payments_complete', 'silver_order_payments', count(*)
    FROM (SELECT order_id FROM silver_order_payments GROUP BY order_id HAVING max(payment_sequential) <> count(*)) p
    UNION ALL
    SELECT 'carrier_before_customer', 'silver_orders', count(*)
    FROM silver_orders WHERE order_status = 'delivered' AND order_delivered_customer_date < order_delivered_carrier_date
    UNION ALL
    SELECT 'not_all_canceled', 'fct_daily_sales', count(*)
    FROM (SELECT 1 FROM fct_daily_sales HAVING sum(canceled_item_count) >= sum(order_item_count)) s
) r
