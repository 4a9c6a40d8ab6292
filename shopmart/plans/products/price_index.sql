WITH monthly AS (
    SELECT product_id, order_month, sum(quantity) AS units, sum(net)::DOUBLE / units AS price
    FROM sales
    WHERE quantity > 0 AND net > 0
    GROUP BY product_id, order_month
),
links AS (
    SELECT category_id, later.order_month, count(*) AS matched_products,
        sum(later.price * earlier.units) / sum(earlier.price * earlier.units) AS laspeyres,
        sum(later.price * later.units) / sum(earlier.price * later.units) AS paasche
    FROM monthly later
    JOIN monthly earlier USING (product_id)
    LEFT JOIN shop_products USING (product_id)
    WHERE later.order_month = earlier.order_month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT category_id, order_month, matched_products, sqrt(laspeyres * paasche) - 1 AS monthly_change,
    100 * product(sqrt(laspeyres * paasche)) OVER (PARTITION BY category_id ORDER BY order_month)
        AS price_index
FROM links
