SELECT avg(CAST(review_score AS DOUBLE)) AS mean_score,
       coalesce(avg(CAST(review_score AS DOUBLE)) BETWEEN 3.5 AND 4.7, TRUE) AS passed
FROM silver_order_reviews
