SELECT customer_unique_id AS customer_sk, customer_unique_id, customer_zip_code_prefix, customer_city,
       customer_state, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_unique_id
        ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC NULLS LAST, customer_id DESC NULLS LAST
    ) AS rn
    FROM silver_customers
) r
WHERE rn = 1
