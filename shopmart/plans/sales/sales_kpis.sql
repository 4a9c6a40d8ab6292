WITH regional AS (
    SELECT *,
        count(DISTINCT order_id) OVER (PARTITION BY order_year, region_name, customer_id) AS placed
    FROM sales LEFT JOIN shop_countries ON ship_country = country_code
)
SELECT order_year, region_name, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS buyers, sum(net)::DOUBLE / order_count AS net_per_order,
    sum(quantity) / order_count AS units_per_order,
    count(DISTINCT customer_id) FILTER (placed >= 2) / nullif(buyers, 0) AS repeat_buyer_share
FROM regional
GROUP BY order_year, region_name
