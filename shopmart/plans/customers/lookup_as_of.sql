WITH winners AS (
    SELECT DISTINCT ON (customer_id, effective_on) * FROM customer_changes ORDER BY change_id DESC
)
SELECT order_id, placed.customer_id, order_date, is_deleted IS FALSE AS has_version,
    if(is_deleted, NULL, segment) AS segment, if(is_deleted, NULL, country_code) AS country_code
FROM dated_orders placed
ASOF LEFT JOIN winners ON placed.customer_id = winners.customer_id AND order_date >= effective_on
