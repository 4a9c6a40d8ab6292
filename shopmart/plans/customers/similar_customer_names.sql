-- DuckDB's levenshtein counts bytes, so one edit is tested as: the names agree before and after
-- some position.
WITH names AS (
    SELECT customer_id, country_code, lower(trim(nfc_normalize(customer_name), ' ')) AS name
    FROM shop_customers
    WHERE name <> ''
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, country_code,
    (a.name <> b.name)::INT AS edits
FROM names a JOIN names b USING (country_code)
WHERE a.customer_id < b.customer_id AND abs(length(a.name) - length(b.name)) <= 1
    AND list_bool_or([
        left(a.name, edit_at - 1) = left(b.name, edit_at - 1)
        AND right(a.name, greatest(length(a.name), length(b.name)) - edit_at)
            = right(b.name, greatest(length(a.name), length(b.name)) - edit_at)
        FOR edit_at IN generate_series(1, greatest(length(a.name), length(b.name)))
    ])
