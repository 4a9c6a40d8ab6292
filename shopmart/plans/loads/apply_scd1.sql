WITH latest AS (
    SELECT DISTINCT ON (customer_id) * FROM customer_changes
    ORDER BY effective_on DESC, change_id DESC
)
SELECT customer_id, customer_name,
    if(change_id IS NULL, registered.segment, latest.segment) AS segment,
    if(change_id IS NULL, registered.country_code, latest.country_code) AS country_code,
    coalesce(is_deleted, false) AS is_deleted, change_id AS last_change_id
FROM shop_customers registered FULL JOIN latest USING (customer_id)
