WITH latest AS (
    SELECT DISTINCT ON (customer_id) customer_id, is_deleted FROM customer_changes
    ORDER BY effective_on DESC, change_id DESC
)
SELECT order_id, if(is_deleted, -1, customer_id) AS customer_id, ordered_at, header_total,
    if(is_deleted, NULL, buyer_note) AS buyer_note, is_deleted IS TRUE AS erased
FROM shop_orders LEFT JOIN latest USING (customer_id)
