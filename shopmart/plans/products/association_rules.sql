WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_id, count(DISTINCT order_id) OVER () AS all_baskets
    FROM order_lines
    WHERE product_id IS NOT NULL
),
items AS (
    SELECT * FROM contents QUALIFY count(*) OVER (PARTITION BY product_id) * 100 >= all_baskets
),
occurrences AS (
    SELECT order_id, [product_id] AS members, all_baskets FROM items
    UNION ALL
    SELECT order_id, list_append(members, product_id), items.all_baskets
    FROM occurrences JOIN items USING (order_id)
    WHERE product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_id) * 100 >= items.all_baskets
),
frequent AS (
    SELECT members, all_baskets, count(*) AS baskets FROM occurrences GROUP BY ALL
),
rules AS (
    SELECT *, [member FOR member IN members IF member <> consequent] AS antecedent
    FROM (SELECT *, unnest(members) AS consequent FROM frequent)
)
SELECT antecedent, consequent, rules.baskets AS order_count,
    order_count / rules.all_baskets AS support, order_count / given.baskets AS confidence,
    confidence / (predicted.baskets / rules.all_baskets) AS lift
FROM rules
JOIN frequent given ON given.members = antecedent
JOIN frequent predicted ON predicted.members = [consequent]
WHERE confidence >= 0.5
