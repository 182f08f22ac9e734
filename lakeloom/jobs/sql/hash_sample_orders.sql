SELECT order_id, CAST(row_number() OVER (ORDER BY md5(order_id || 'ci-seeds'), order_id) AS INTEGER) AS sample_rank
FROM (
    SELECT DISTINCT o.order_id
    FROM bronze_orders o
    WHERE o.order_id IS NOT NULL AND o.customer_id IS NOT NULL
      AND o.customer_id IN (SELECT customer_id FROM bronze_customers WHERE customer_id IS NOT NULL)
) c
QUALIFY sample_rank <= 2000
