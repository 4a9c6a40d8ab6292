WITH RECURSIVE climbs AS (
    SELECT category_id, parent_id, [category_id] AS visited, category_name FROM product_categories
    UNION ALL
    SELECT climbs.category_id, above.parent_id, list_append(visited, above.category_id),
        above.category_name
    FROM climbs JOIN product_categories above ON climbs.parent_id = above.category_id
    WHERE NOT list_contains(visited, above.category_id)
),
departments AS (
    SELECT product_id, arg_max(category_name, len(visited)) AS department
    FROM shop_products JOIN climbs USING (category_id)
    WHERE product_id <> -1
    GROUP BY product_id
),
regions AS (
    SELECT customer_id, region_name
    FROM shop_customers JOIN shop_countries USING (country_code)
    WHERE customer_id <> -1
)
SELECT order_year AS year, coalesce(department, 'Unknown') AS department,
    coalesce(region_name, 'Unknown') AS region_name, count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS units, sum(net)::DOUBLE AS net_sales
FROM sales
LEFT JOIN departments USING (product_id)
LEFT JOIN regions USING (customer_id)
WHERE coalesce(discount_rate, 0) BETWEEN 0 AND 1
GROUP BY ALL
