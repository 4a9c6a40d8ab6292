WITH products AS (
    SELECT product_id, category_id,
        sum(net) FILTER (order_year = 2023) AS old_net,
        sum(quantity) FILTER (order_year = 2023) AS old_units,
        sum(net) FILTER (order_year = 2024) AS new_net,
        sum(quantity) FILTER (order_year = 2024) AS new_units,
        old_net::DOUBLE / old_units AS old_price, new_net::DOUBLE / new_units AS new_price
    FROM sales LEFT JOIN shop_products USING (product_id)
    WHERE quantity > 0 AND order_year IN (2023, 2024)
    GROUP BY product_id, category_id
)
SELECT category_id, coalesce(sum(old_net), 0)::DOUBLE AS prior_sales,
    coalesce(sum(new_net), 0)::DOUBLE AS current_sales,
    coalesce(sum((new_units - old_units) * old_price), 0) AS volume_effect,
    coalesce(sum((new_price - old_price) * new_units), 0) AS price_effect,
    coalesce(sum(new_net) FILTER (old_units IS NULL), 0)::DOUBLE AS new_effect,
    coalesce(sum(-old_net) FILTER (new_units IS NULL), 0)::DOUBLE AS lost_effect
FROM products
GROUP BY category_id
