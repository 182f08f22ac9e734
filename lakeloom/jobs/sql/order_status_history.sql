WITH versions AS (
    SELECT order_id, lower(trim(order_status)) AS status, updated_at, customer_id,
           timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS arrived
    FROM bronze_orders WHERE order_id IS NOT NULL
),
runs AS (SELECT DISTINCT order_id, arrived FROM versions WHERE arrived IS NOT NULL),
published AS (
    SELECT r.order_id, r.arrived,
           first(v.status ORDER BY v.updated_at DESC NULLS LAST, v.arrived DESC NULLS LAST, v.customer_id DESC NULLS LAST, v.status DESC NULLS LAST) AS status
    FROM runs r JOIN versions v ON v.order_id = r.order_id AND v.arrived <= r.arrived
    GROUP BY r.order_id, r.arrived
),
compared AS (
    SELECT *, lag(status) OVER w AS before, row_number() OVER w AS place
    FROM published WINDOW w AS (PARTITION BY order_id ORDER BY arrived)
)
SELECT order_id, status AS order_status, arrived AS valid_from, lead(arrived) OVER (PARTITION BY order_id ORDER BY arrived) AS valid_to
FROM compared WHERE place = 1 OR status IS DISTINCT FROM before
