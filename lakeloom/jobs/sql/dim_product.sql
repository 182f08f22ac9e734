SELECT product_id AS product_sk, product_id, product_category_name,
       coalesce(product_category_name_english, product_category_name, 'unknown') AS product_category,
       product_name_length, product_description_length, product_photos_qty, product_weight_g,
       product_length_cm, product_height_cm, product_width_cm, updated_at
FROM silver_products
