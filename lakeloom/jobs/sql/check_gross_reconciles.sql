SELECT order_item_key, price, freight_value, gross_amount
FROM fct_order_items
WHERE abs(gross_amount - (price + freight_value)) > 0.0001
