WITH winners AS (
    SELECT DISTINCT ON (customer_id, effective_on) *, (segment, country_code, is_deleted) AS state
    FROM customer_changes
    ORDER BY change_id DESC
),
starts AS (
    SELECT * FROM winners
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY effective_on)
)
SELECT customer_id, row_number() OVER in_order::INT AS version_no, segment, country_code,
    is_deleted, effective_on AS valid_from, lead(effective_on) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY customer_id ORDER BY effective_on)
