WITH tagged AS (
    SELECT order_year, order_id, net, greatest(len(list_distinct(tags)), 1) AS tag_count,
        unnest(if(len(list_distinct(tags)) > 0, list_distinct(tags), [NULL])) AS tag
    FROM sales LEFT JOIN shop_products USING (product_id)
)
SELECT order_year, tag, count(DISTINCT order_id) AS order_count, sum(net)::DOUBLE AS net_sales,
    sum(net::DOUBLE / tag_count) AS allocated_sales
FROM tagged
GROUP BY ALL
