SELECT coalesce(o.order_id, p.order_id) AS order_id, o.owed, p.paid, coalesce(abs(o.owed - p.paid) < 0.005, false) AS balanced
FROM (SELECT order_id, CAST(sum(CAST(gross_amount AS DECIMAL(38, 10))) AS DOUBLE) AS owed FROM fct_order_items GROUP BY order_id) o
FULL JOIN (SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(38, 10))) AS DOUBLE) AS paid FROM silver_order_payments GROUP BY order_id) p
  ON o.order_id = p.order_id
