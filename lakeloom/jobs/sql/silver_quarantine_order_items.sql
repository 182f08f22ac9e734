SELECT *
FROM silver_order_items
WHERE is_quarantined = 1 OR price IS NULL OR freight_value IS NULL
