WITH cleaned AS (
    SELECT record_id,
        upper(nullif(trim(COLUMNS(* EXCLUDE (record_id, received_at)), e' \t'), ''))
    FROM dirty_lines
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(quantity, '-?[0-9]{1,9}')
            THEN quantity::INT END AS typed_quantity,
        CASE WHEN regexp_full_match(price, '-?[0-9]{1,9}(\.[0-9]{1,2})?')
            THEN price::DECIMAL(18, 2) END AS typed_price,
        CASE
            WHEN regexp_full_match(ordered_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                THEN try_strptime(ordered_at, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(ordered_at, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):\d\d')
                THEN try_strptime(ordered_at, '%d/%m/%Y %H:%M')
        END AS typed_time
    FROM cleaned
)
SELECT record_id, order_no, sku, typed_quantity AS quantity, typed_price AS price,
    typed_time AS ordered_at, account_no,
    (typed.quantity IS NOT NULL AND typed_quantity IS NULL)::INT
        + (typed.price IS NOT NULL AND typed_price IS NULL)::INT
        + (typed.ordered_at IS NOT NULL AND typed_time IS NULL)::INT AS unparsed_fields
FROM typed
