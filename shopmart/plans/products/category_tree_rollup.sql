WITH RECURSIVE subtrees AS (
    SELECT category_id AS top_id, category_id FROM product_categories
    UNION
    SELECT top_id, child.category_id
    FROM subtrees JOIN product_categories child ON child.parent_id = subtrees.category_id
)
SELECT top_id AS category_id, count(DISTINCT subtrees.category_id) AS subtree_size,
    coalesce(sum(net) FILTER (subtrees.category_id = top_id), 0)::DOUBLE AS own_sales,
    coalesce(sum(net), 0)::DOUBLE AS subtree_sales, count(DISTINCT order_id) AS subtree_orders
FROM subtrees
LEFT JOIN (SELECT * FROM lines JOIN shop_products USING (product_id)) USING (category_id)
GROUP BY top_id
