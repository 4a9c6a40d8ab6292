-- DuckDB respells JSON numbers and does not check the shape of nested members, so this statement
-- holds only for documents that are regular in those two respects.
WITH documents AS (
    SELECT file_name, raw_text,
        CASE WHEN json_type(try_cast(raw_text AS JSON)) = 'OBJECT' THEN raw_text END AS document
    FROM feed_records
    WHERE file_format = 'json' AND raw_text <> ''
),
elements AS (
    SELECT *, trim(line ->> 'quantity', e' \t') AS quantity, trim(line ->> 'price', e' \t') AS price
    FROM documents
    LEFT JOIN unnest(json_extract(document, '$.lines[*]')) WITH ORDINALITY AS list (line, line_no)
        ON true
)
SELECT file_name, document ->> 'order_no' AS order_no, document ->> 'ordered_at' AS ordered_at,
    document ->> '$.buyer.account_no' AS account_no, line_no::INT AS line_no, line ->> 'sku' AS sku,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]{1,9}') THEN quantity::INT END AS quantity,
    CASE WHEN regexp_full_match(price, '-?[0-9]{1,9}(\.[0-9]{1,2})?')
        THEN price::DECIMAL(18, 2) END AS price,
    CASE WHEN document IS NULL THEN raw_text END AS corrupt_record
FROM elements
