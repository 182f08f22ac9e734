SELECT * FROM bronze_customers WHERE customer_id IN (SELECT customer_id FROM slice_orders WHERE customer_id IS NOT NULL)
