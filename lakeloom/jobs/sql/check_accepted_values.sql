SELECT 'silver_orders' AS model, 'order_status' AS column_name, order_status AS value, CAST(count(*) AS BIGINT) AS rows
FROM silver_orders
WHERE order_status IS NOT NULL
  AND order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
GROUP BY order_status
UNION ALL
SELECT 'silver_order_payments', 'payment_type', payment_type, CAST(count(*) AS BIGINT)
FROM silver_order_payments
WHERE payment_type IS NOT NULL
  AND payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
GROUP BY payment_type
UNION ALL
SELECT 'silver_customers', 'customer_state', customer_state, CAST(count(*) AS BIGINT)
FROM silver_customers
WHERE customer_state IS NOT NULL
  AND customer_state NOT IN ('AC', 'AL', 'AP', 'AM', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MT', 'MS', 'MG', 'PA',
                             'PB', 'PR', 'PE', 'PI', 'RJ', 'RN', 'RS', 'RO', 'RR', 'SC', 'SP', 'SE', 'TO')
GROUP BY customer_state
