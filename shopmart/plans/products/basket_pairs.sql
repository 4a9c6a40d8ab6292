WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets,
        count(DISTINCT order_id) OVER () AS all_baskets
    FROM (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    pair_orders / a.all_baskets AS support, pair_orders / a.baskets AS confidence_a_to_b,
    pair_orders / b.baskets AS confidence_b_to_a,
    support / (a.baskets / a.all_baskets * b.baskets / a.all_baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.baskets, b.baskets, a.all_baskets
HAVING pair_orders >= 3
