WITH records AS (
    SELECT file_name, raw_text,
        CASE WHEN regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",]*),){6}') THEN [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_text || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM feed_records
    WHERE file_format = 'csv' AND raw_text <> ''
)
SELECT file_name, fields[1] AS order_no, fields[2] AS sku, fields[3] AS quantity,
    fields[4] AS price, fields[5] AS ordered_at, fields[6] AS account_no,
    CASE WHEN fields IS NULL THEN raw_text END AS corrupt_record
FROM records
