SELECT f.n AS fact_rows, s.n AS expected_rows, f.n = s.n AS passed
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM fct_order_items) f,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM silver_order_items WHERE is_quarantined = 0) s
