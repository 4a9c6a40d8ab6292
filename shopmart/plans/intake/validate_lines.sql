WITH cleaned AS (
    SELECT record_id,
        upper(nullif(trim(COLUMNS(* EXCLUDE (record_id, received_at)), e' \t'), ''))
    FROM dirty_lines
),
timed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(ordered_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                THEN try_strptime(ordered_at, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(ordered_at, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):\d\d')
                THEN try_strptime(ordered_at, '%d/%m/%Y %H:%M')
        END AS typed_time
    FROM cleaned
),
verdicts AS (
    SELECT record_id, order_no IS NOT NULL AS order_present,
        sku IN (SELECT sku FROM shop_products) AS product_known,
        regexp_full_match(quantity, '[0-9]{1,9}')
            AND try_cast(quantity AS INT) > 0 AS quantity_positive,
        regexp_full_match(price, '[0-9]{1,9}(\.[0-9]{1,2})?') AS price_valid,
        typed_time IS NOT NULL AS time_valid,
        account_no IS NULL
            OR account_no IN (SELECT account_no FROM shop_customers) AS customer_known
    FROM timed
)
SELECT record_id,
    coalesce(list(name ORDER BY name) FILTER (passed IS NOT TRUE), []) AS failed_rules,
    bool_and(passed IS TRUE) AS accepted
FROM verdicts UNPIVOT INCLUDE NULLS (passed FOR name IN (COLUMNS(* EXCLUDE record_id)))
GROUP BY record_id
