WITH cleaned AS (
    SELECT record_id, upper(nullif(trim(COLUMNS(['order_no', 'sku']), e' \t'), '')),
        received_at, quantity, price
    FROM dirty_lines
)
SELECT *, 1::BIGINT AS copies FROM cleaned WHERE order_no IS NULL OR sku IS NULL
UNION ALL
SELECT *, count(*) OVER (PARTITION BY order_no, sku)
FROM cleaned
WHERE order_no IS NOT NULL AND sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_no, sku ORDER BY received_at DESC, record_id DESC) = 1
