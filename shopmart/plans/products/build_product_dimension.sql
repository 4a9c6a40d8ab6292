WITH RECURSIVE climbs AS (
    SELECT category_id, parent_id, [category_id] AS visited, [category_name] AS names
    FROM product_categories
    UNION ALL
    SELECT climbs.category_id, above.parent_id, list_append(visited, above.category_id),
        list_append(names, above.category_name)
    FROM climbs JOIN product_categories above ON climbs.parent_id = above.category_id
    WHERE NOT list_contains(visited, above.category_id)
),
paths AS (
    SELECT category_id, arg_max(names, len(names)) AS names FROM climbs GROUP BY category_id
)
SELECT product_id AS product_key, sku,
    coalesce(upper(nullif(trim(brand, ' '), '')), 'Unknown') AS brand, list_price,
    coalesce(names[1], 'Unknown') AS category, coalesce(names[-1], 'Unknown') AS department,
    if(names IS NULL, 'Unknown', array_to_string(list_reverse(names), ' > ')) AS category_path,
    coalesce(len(names), 0)::INT AS category_depth
FROM shop_products LEFT JOIN paths USING (category_id)
WHERE product_id <> -1
UNION ALL
SELECT -1, 'Unknown', 'Unknown', NULL, 'Unknown', 'Unknown', 'Unknown', 0
