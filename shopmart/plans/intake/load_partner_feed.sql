WITH records AS (
    SELECT file_name, raw_text,
        CASE WHEN regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",]*),){6}') THEN [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_text || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM feed_records
    WHERE file_format = 'csv' AND raw_text <> ''
),
cleaned AS (
    SELECT file_name, [upper(nullif(trim(field, e' \t'), '')) FOR field IN fields] AS texts,
        texts[1] AS order_no, texts[2] AS sku, texts[3] AS quantity, texts[4] AS price,
        texts[5] AS ordered_at, texts[6] AS account_no
    FROM records
),
typed AS (
    SELECT file_name, order_no, sku, account_no,
        CASE WHEN regexp_full_match(quantity, '[0-9]{1,9}') THEN quantity::INT END AS quantity,
        CASE WHEN regexp_full_match(price, '[0-9]{1,9}(\.[0-9]{1,2})?')
            THEN price::DECIMAL(24, 2) END AS price,
        CASE
            WHEN regexp_full_match(ordered_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                THEN try_strptime(ordered_at, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(ordered_at, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):\d\d')
                THEN try_strptime(ordered_at, '%d/%m/%Y %H:%M')
        END AS typed_time
    FROM cleaned
),
judged AS (
    SELECT *,
        CASE
            WHEN (order_no IS NOT NULL AND sku IN (SELECT sku FROM shop_products) AND quantity > 0
                AND price IS NOT NULL AND typed_time IS NOT NULL) IS NOT TRUE THEN 'rejected'
            WHEN row_number() OVER (
                PARTITION BY order_no, sku, quantity, price, typed_time, account_no
                ORDER BY file_name
            ) > 1 THEN 'duplicate'
            ELSE 'loaded'
        END AS fate,
        (account_no IN (SELECT account_no FROM shop_customers)) IS TRUE AS is_known
    FROM typed
)
SELECT file_name, count(*) AS records, count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'duplicate') AS duplicates, count(*) FILTER (fate = 'loaded') AS loaded,
    count(*) FILTER (fate = 'loaded' AND NOT is_known) AS unknown_customers,
    coalesce(sum(quantity * price) FILTER (fate = 'loaded'), 0)::DOUBLE AS gross_sales
FROM judged
GROUP BY file_name
