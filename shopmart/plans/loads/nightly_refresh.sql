WITH winners AS (
    SELECT DISTINCT ON (customer_id, effective_on) * FROM customer_changes ORDER BY change_id DESC
),
fact AS (
    SELECT corrected_sales.*, customer_id
    FROM corrected_sales LEFT JOIN shop_orders USING (order_id)
)
SELECT order_month, if(is_deleted, NULL, segment) AS segment,
    count(DISTINCT order_id) AS order_count, count(DISTINCT fact.customer_id) AS buyers,
    sum(quantity)::BIGINT AS units, sum(net)::DOUBLE AS net_sales
FROM fact
ASOF LEFT JOIN winners ON fact.customer_id = winners.customer_id AND order_date >= effective_on
GROUP BY ALL
