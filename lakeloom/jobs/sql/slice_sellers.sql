SELECT * FROM bronze_sellers WHERE seller_id IN (SELECT seller_id FROM slice_order_items)
