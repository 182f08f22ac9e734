SELECT
    CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
    d AS date_actual,
    CAST(year(d) AS BIGINT) AS year_number,
    CAST(quarter(d) AS BIGINT) AS quarter_number,
    CAST(month(d) AS BIGINT) AS month_number,
    CAST(weekofyear(d) AS BIGINT) AS week_number,
    CAST(day(d) AS BIGINT) AS day_of_month,
    strftime(d, '%A') AS day_name,
    strftime(d, '%B') AS month_name,
    CAST(CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM (
    SELECT CAST(g AS DATE) AS d
    FROM (
        SELECT greatest(min(order_date), DATE '2016-01-01') AS lo, least(max(order_date), DATE '2019-01-01') AS hi
        FROM silver_orders
    ) b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS s(g)
    WHERE b.lo <= b.hi
) days
