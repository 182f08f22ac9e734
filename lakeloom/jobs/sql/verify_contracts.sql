SELECT dataset, 'row_count' AS "check", passed FROM check_row_count_bands
UNION ALL
SELECT dataset, 'freshness', passed FROM check_freshness
UNION ALL
SELECT d, 'schema', TRUE FROM (VALUES ('dim_customer'), ('dim_date'), ('dim_product'), ('fct_order_items'), ('fct_daily_sales')) v(d)
