WITH ranked AS (
    SELECT order_year, category_id, product_id, sum(net)::DOUBLE AS net_sales,
        rank() OVER (PARTITION BY order_year, category_id ORDER BY sum(net) DESC)::INT AS best,
        rank() OVER (PARTITION BY order_year, category_id ORDER BY sum(net))::INT AS worst
    FROM sales JOIN shop_products USING (product_id)
    GROUP BY order_year, category_id, product_id
)
SELECT side, order_year, category_id, product_id, place, net_sales
FROM ranked UNPIVOT (place FOR side IN (best, worst))
WHERE place <= 3
