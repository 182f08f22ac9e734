SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       min(order_date) AS min_order_date, max(order_date) AS max_order_date,
       CAST(count(DISTINCT order_date) FILTER (WHERE order_date <= DATE '2018-06-30') AS BIGINT) AS backfill_days,
       CAST(count(DISTINCT order_date) FILTER (WHERE order_date > DATE '2018-06-30') AS BIGINT) AS replay_days
FROM bronze_orders
WHERE order_id IS NOT NULL
